"""Reports on video tags, tag history and how tags match user interests."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode_outer,
    lit,
    size,
    sort_array,
)

from vidlake.functions.tags import CATEGORY_SEPARATOR, TAG_SEPARATOR, join_tags
from vidlake.operators.events import (
    count_likers,
    deduplicate_events,
    flatten_events,
    is_type,
    like_pairs,
)
from vidlake.operators.joins import fan_out_join, skew_join
from vidlake.operators.ordered import top_per_key
from vidlake.operators.tagging import (
    TAGGING_TYPES,
    catalogue_tags,
    created_videos,
    build_tag_periods,
)
from vidlake.operators.users import interests
from vidlake.sources.dataset import read_log, read_profiles
from vidlake.sources.tables import create_empty_df
from vidlake.workspace import checkpointed, checkpoint_and_count

TOP_VIDEOS = 10
# Minimum support for a frequent tag set: both an absolute video count and 1/divisor of all videos.
FREQUENT_MIN_VIDEOS = 5
FREQUENT_SUPPORT_DIVISOR = 200


def concat_video_tags(log: DataFrame) -> DataFrame:
    """Return the distinct assigned ``tags``, sorted and comma-separated, for each video with a creation event."""
    return (
        flatten_events(log, TAGGING_TYPES, ["video_id", "event", "tags"])
        .filter(col("video_id").isNotNull())
        .withColumn("tag", explode_outer("tags"))
        .groupBy("video_id")
        .agg(
            collect_set("tag").alias("tags"),
            bool_or(is_type("created")).alias("is_created"),
        )
        .filter("is_created")
        .select("video_id", join_tags(sort_array("tags")).alias("tags"))
    )


def video_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each video's tags from its ``created`` and ``add_tags`` events."""
    return concat_video_tags(read_log(spark, data_dir))


def join_creations_to_additions(log: DataFrame) -> DataFrame:
    """Return both timestamps and the concatenated tags for each ``created``/``add_tags`` event pair."""
    events = deduplicate_events(log, TAGGING_TYPES).filter(col("video_id").isNotNull())
    tag_events = checkpointed(
        events.select(
            "event",
            "video_id",
            "timestamp",
            coalesce(join_tags(col("tags")), lit("")).alias("text"),
        )
    )
    creations = (
        tag_events.filter(is_type("created"))
        .drop("event")
        .toDF("video_id", "created_timestamp", "created_tags")
    )
    additions = (
        tag_events.filter(is_type("add_tags"))
        .drop("event")
        .toDF("video_id", "added_timestamp", "added_tags")
    )
    tags = concat_ws(TAG_SEPARATOR, "created_tags", coalesce("added_tags", lit("")))
    pairs = fan_out_join(creations, additions, ["video_id"], "left")
    return pairs.select(
        "video_id", "created_timestamp", "added_timestamp", tags.alias("tags")
    )


def join_added_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ``created`` events to ``add_tags`` events on ``video_id``."""
    return join_creations_to_additions(read_log(spark, data_dir))


def tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the periods when each tag was active on each video, accounting for removals."""
    periods = build_tag_periods(read_log(spark, data_dir))
    return periods.withColumnsRenamed(
        {"on_at": "added_timestamp", "off_at": "removed_timestamp"}
    )


def top_videos_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten videos per tag by liker count, breaking ties by lowest video id."""
    log = read_log(spark, data_dir)
    liker_counts = skew_join(
        catalogue_tags(log), count_likers(like_pairs(log)), ["video_id"]
    )
    ranked = top_per_key(
        liker_counts, ["tag"], [desc("likers"), "video_id"], TOP_VIDEOS
    )
    return ranked.select("tag", "rank", "video_id", "likers")


def compute_supply_and_demand(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count users, videos, total likes and likes from interested users for each interest category."""
    likes = like_pairs(log)
    tags = catalogue_tags(log)
    user_interests = interests(profiles)
    demand = user_interests.groupBy("tag").agg(count("*").alias("n_users"))
    supply = (
        skew_join(tags, count_likers(likes), ["video_id"], "left")
        .groupBy("tag")
        .agg(count("*").alias("n_videos"), F.sum("likers").alias("likes"))
    )
    matched_likes = (
        skew_join(
            fan_out_join(likes, user_interests, ["user_id"]),
            tags,
            ["video_id", "tag"],
            "left_semi",
        )
        .groupBy("tag")
        .agg(count("*").alias("likes_by_interested"))
    )
    return (
        demand.join(supply, "tag", "left")
        .join(matched_likes, "tag", "left")
        .fillna(0)
        .withColumnRenamed("tag", "category")
    )


def category_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand (interested users) with supply (tagged videos and their likes) per category."""
    return compute_supply_and_demand(
        read_log(spark, data_dir), read_profiles(spark, data_dir)
    )


def mine_tag_sets(log: DataFrame) -> DataFrame:
    """Return each frequent tag set with its size, video count and support across all created videos.

    An infrequent tag cannot be in a frequent set. Pruning those first keeps baskets small and bounds
    the FP-growth item list to 200 times the mean number of tags per video.
    """
    n_videos = created_videos(log).count()
    min_count = max(FREQUENT_MIN_VIDEOS, math.ceil(n_videos / FREQUENT_SUPPORT_DIVISOR))
    tags = catalogue_tags(log)
    frequent_tags = (
        tags.groupBy("tag").count().filter(col("count") >= min_count).select("tag")
    )
    baskets, n_baskets = checkpoint_and_count(
        skew_join(tags, frequent_tags, ["tag"], "left_semi")
        .groupBy("video_id")
        .agg(collect_list("tag").alias("items"))
        .filter(size("items") > 1)
    )
    if n_baskets < min_count:
        return create_empty_df(
            log.sparkSession, "tags STRING, n_tags INT, n_videos BIGINT, support DOUBLE"
        )
    # FPGrowth uses ceil(minSupport * n_baskets); subtracting 0.5 makes that exactly ``min_count``.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    return itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items"), CATEGORY_SEPARATOR).alias("tags"),
        size("items").alias("n_tags"),
        col("freq").alias("n_videos"),
        (col("freq") / n_videos).alias("support"),
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more tags using parallel FP-growth."""
    return mine_tag_sets(read_log(spark, data_dir))
