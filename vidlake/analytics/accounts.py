"""Account abuse detection: shared email addresses and bot-like bursts of likes."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    max_by,
    sequence,
    struct,
    translate,
    trim,
)

from vidlake.functions.numbers import floor_div
from vidlake.functions.times import HOUR, to_utc
from vidlake.operators.events import select_clean_events, clean_events, flatten_events
from vidlake.operators.graphs import connected_components
from vidlake.operators.joins import skew_join
from vidlake.sources.dataset import read_log, read_table
from vidlake.workspace import checkpoint_lookup_table

BURST_SECONDS = 60
BURST_LIKES = 20


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that have ever shared an email address, directly or transitively.

    Addresses are trimmed and lowercased (ASCII only) before comparison. Each ID gets an edge only to the
    minimum ID for each of its addresses, so a widely shared address adds at most one edge per user.
    """
    tables = ["site_users", "user_updates", "user_changes", "stored_users"]
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    user_emails = (
        reduce(
            DataFrame.unionByName,
            [
                read_table(spark, data_dir, name).select("id", "email")
                for name in tables
            ],
        )
        .filter(col("id").isNotNull() & col("email").contains("@"))
        .select("id", normalized_email.alias("address"))
        .distinct()
    )
    shared_emails = (
        user_emails.groupBy("address")
        .agg(F.min("id").alias("lowest"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    components = connected_components(
        skew_join(user_emails, shared_emails, ["address"]).select("id", "lowest")
    ).toDF("id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return skew_join(components, group_sizes, ["group_id"]).select(
        "id", "group_id", "group_size"
    )


def find_like_bursts(log: DataFrame) -> DataFrame:
    """Return ``peak_likes``, ``peak_start`` and ``total_likes`` for each user with a burst.

    At least half of any burst falls within one clock minute, so a cheap count before deduplication filters
    out most users. The remaining likes are counted per second and summed over a sliding window partitioned
    by user and hour. The first seconds of each hour are replicated to the previous hour's partition so that
    windows crossing the boundary are complete.
    """
    event_ts = col("timestamp")
    likes_per_minute = (
        select_clean_events(log, ["like"])
        .groupBy("user_id", floor_div(event_ts, BURST_SECONDS))
        .count()
    )
    candidate_users = (
        likes_per_minute.filter(col("count") * 2 >= BURST_LIKES)
        .select("user_id")
        .distinct()
    )
    likes = skew_join(
        flatten_events(log, ["like"]),
        checkpoint_lookup_table(candidate_users),
        ["user_id"],
        "left_semi",
    )
    hour_buckets = sequence(
        floor_div(event_ts - BURST_SECONDS + 1, HOUR), floor_div(event_ts, HOUR)
    )
    burst_window = (
        Window.partitionBy("user_id", "hour")
        .orderBy(event_ts)
        .rangeBetween(0, BURST_SECONDS - 1)
    )
    return (
        clean_events(likes)
        .groupBy("user_id", "timestamp")
        .agg(count("*").alias("likes"))
        .withColumn("hour", explode(hour_buckets))
        .withColumn("burst", F.sum("likes").over(burst_window))
        .filter(col("hour") == floor_div(event_ts, HOUR))
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_likes"),
            to_utc(max_by(event_ts, struct("burst", -event_ts))).alias("peak_start"),
            F.sum("likes").alias("total_likes"),
        )
        .filter(col("peak_likes") >= BURST_LIKES)
    )


def like_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least 20 likes in a 60-second window, along with their earliest peak window."""
    return find_like_bursts(read_log(spark, data_dir))
