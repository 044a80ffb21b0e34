"""Data quality checks of the event log, both internal and against the user and video tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit

from vidlake.functions.numbers import parse_integer
from vidlake.functions.times import HOUR, epoch_ceil, epoch_floor
from vidlake.operators.events import (
    deduplicate_events,
    flatten_events,
    has_both_ids,
    is_type,
)
from vidlake.operators.joins import fan_out_join, skew_join
from vidlake.schemas import EVENT_FIELDS
from vidlake.sources.dataset import read_log, read_table

LANDING_INTERVAL = 3 * HOUR

_ENTITY_BY_TABLE = {
    "site_users": "user",
    "user_updates": "user",
    "video_uploads": "video",
    "stored_videos": "video",
}


def count_foreign_edits(log: DataFrame) -> DataFrame:
    """Count tag additions and removals per user and video, for videos created only by other users."""
    edits = (
        deduplicate_events(log, ["created", "add_tags", "remove_tags"])
        .filter(has_both_ids())
        .groupBy("video_id", "user_id")
        .agg(
            count_if(is_type("add_tags")).alias("n_adds"),
            count_if(is_type("remove_tags")).alias("n_removes"),
            bool_or(is_type("created")).alias("is_own"),
        )
    )
    created_video_ids = _event_creators(log).select("video_id").distinct()
    return skew_join(
        edits.filter(~col("is_own")).drop("is_own"),
        created_video_ids,
        ["video_id"],
        "left_semi",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and video IDs referenced by events but missing from every table, with first and last timestamps."""
    known_ids = [
        read_table(spark, data_dir, table).select(lit(kind).alias("kind"), "id")
        for table, kind in _ENTITY_BY_TABLE.items()
    ]
    referenced_ids = (
        deduplicate_events(read_log(spark, data_dir))
        .select(
            "timestamp", col("user_id").alias("user"), col("video_id").alias("video")
        )
        .unpivot("timestamp", ["user", "video"], "kind", "id")
        .filter(col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(
            count("*").alias("n_events"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    return skew_join(
        referenced_ids,
        reduce(DataFrame.unionByName, known_ids).distinct(),
        ["kind", "id"],
        "left_anti",
    )


def creator_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between a video's creator in the video file and in its creation events."""
    file_creators = _file_creators(
        read_table(spark, data_dir, "video_uploads")
    ).withColumnRenamed("user_id", "file_creator")
    event_creators = _event_creators(read_log(spark, data_dir)).withColumnRenamed(
        "user_id", "event_creator"
    )
    return fan_out_join(file_creators, event_creators, ["video_id"]).filter(
        col("file_creator") != col("event_creator")
    )


def foreign_tag_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who add or remove tags on videos that they did not create."""
    return count_foreign_edits(read_log(spark, data_dir))


def count_private_reactions(log: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count likes, comments and distinct users per private video, excluding its owners."""
    private_videos = (
        uploads.groupBy(col("id").alias("video_id"))
        .agg(bool_and(col("private").eqNullSafe(1)).alias("is_private"))
        .filter("is_private")
    )
    reactions = flatten_events(log, ["like", "commented"]).filter(has_both_ids())
    per_user_counts = (
        skew_join(reactions, private_videos, ["video_id"], "left_semi")
        .distinct()
        .groupBy("video_id", "user_id")
        .agg(
            count_if(is_type("like")).alias("likes"),
            count_if(is_type("commented")).alias("comments"),
        )
    )
    return (
        skew_join(
            per_user_counts,
            _file_creators(uploads),
            ["video_id", "user_id"],
            "left_anti",
        )
        .groupBy("video_id")
        .agg(
            F.sum("likes").alias("likes"),
            F.sum("comments").alias("comments"),
            count("*").alias("outsiders"),
        )
    )


def private_video_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and comments from non-owners on videos marked private in every upload."""
    return count_private_reactions(
        read_log(spark, data_dir), read_table(spark, data_dir, "video_uploads")
    )


def count_deliveries(log: DataFrame) -> DataFrame:
    """Count arrivals per ``landed_at`` batch, and classify the events first seen in that batch.

    An event is late if its event time is more than one landing interval before its first arrival.
    """
    arrivals = flatten_events(log, keep=["landed_at"]).dropna(
        "all", subset=EVENT_FIELDS
    )
    landed_at = col("landed_at")
    timestamp = col("timestamp")
    first_arrivals = (
        arrivals.groupBy(*EVENT_FIELDS)
        .agg(F.min(landed_at).alias("landed_at"))
        .groupBy("landed_at")
        .agg(
            count("*").alias("new_events"),
            count_if(timestamp < epoch_ceil(landed_at) - LANDING_INTERVAL).alias(
                "late_events"
            ),
            count_if(timestamp > epoch_floor(landed_at)).alias("future_events"),
        )
    )
    return (
        arrivals.groupBy("landed_at")
        .agg(count("*").alias("arrivals"))
        .join(first_arrivals, "landed_at", "left")
        .fillna(0)
        .withColumn("repeats", col("arrivals") - col("new_events"))
        .select(
            "landed_at",
            "arrivals",
            "new_events",
            "repeats",
            "late_events",
            "future_events",
        )
    )


def event_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, new, duplicate, late and future-dated events per ingestion batch."""
    return count_deliveries(read_log(spark, data_dir))


def _file_creators(uploads: DataFrame) -> DataFrame:
    creators = uploads.select(
        col("id").alias("video_id"), parse_integer(col("creator_id")).alias("user_id")
    )
    return creators.filter(has_both_ids()).distinct()


def _event_creators(log: DataFrame) -> DataFrame:
    return (
        flatten_events(log, ["created"], ["video_id", "user_id"])
        .filter(has_both_ids())
        .distinct()
    )
