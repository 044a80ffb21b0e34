"""Engagement metrics: event counts over time, per video and per user segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    isnull,
    pmod,
    row_number,
    sha2,
    struct,
    to_json,
    when,
)

from vidlake.functions.numbers import floor_div
from vidlake.functions.tags import join_tags
from vidlake.functions.times import day_to_date, epoch_day, to_utc
from vidlake.operators.events import (
    select_clean_events,
    clean_events,
    deduplicate_events,
    flatten_events,
    is_type,
)
from vidlake.operators.joins import skew_join
from vidlake.schemas import EVENT_FIELDS
from vidlake.sources.dataset import read_log, read_profiles

BUCKET_SECONDS = 1000
PREVIEW_ROWS = 5


def count_event_types(log: DataFrame) -> DataFrame:
    """Count distinct events per ``event`` value, including unknown types."""
    return aggregate_by_event_type(deduplicate_events(log))


def aggregate_by_event_type(events: DataFrame) -> DataFrame:
    """Count events per ``event`` value. The input must already be deduplicated."""
    return events.groupBy("event").agg(count("*").alias("n_events"))


def count_likes_over_time(
    log: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Count distinct, timestamped likes per time ``bucket``. ``log`` may be a streaming DataFrame.

    Deduplication compares text fields by their digest, so streaming state has a fixed size per like.
    """
    has_text = isnotnull("tags") | isnotnull("comment")
    digest = when(has_text, sha2(to_json(struct("tags", "comment")), 256)).alias(
        "digest"
    )
    likes = flatten_events(log, ["like"]).select(
        "user_id", "video_id", "timestamp", digest
    )
    return aggregate_likes_by_bucket(likes.distinct(), bucket_seconds)


def aggregate_likes_by_bucket(
    likes: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Count timestamped likes per time ``bucket``. The input must already be deduplicated."""
    bucket = floor_div(col("timestamp"), bucket_seconds)
    return (
        likes.filter(isnotnull("timestamp"))
        .groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("likes"))
    )


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every event type in the log with its event count, to help detect misspelt and new types."""
    return count_event_types(read_log(spark, data_dir))


def like_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes across all videos in buckets of 1000 seconds, in time order."""
    return count_likes_over_time(read_log(spark, data_dir)).orderBy("bucket")


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened, deduplicated events with comma-separated tags. No validation is applied."""
    return deduplicate_events(read_log(spark, data_dir)).withColumn(
        "tags", join_tags(col("tags"))
    )


def first_events(log: DataFrame) -> DataFrame:
    """Return the earliest distinct events by ingestion time, with their row number in ``position``."""
    output_columns = ["landed_at", "timestamp", "user_id", "video_id", "event"]
    sort_order = [asc_nulls_last(column) for column in output_columns]
    return (
        flatten_events(log, keep=["landed_at"])
        .dropna("all", subset=EVENT_FIELDS)
        .groupBy(*EVENT_FIELDS)
        .agg(F.min("landed_at").alias("landed_at"))
        .orderBy(sort_order)
        .limit(PREVIEW_ROWS)
        .select(
            row_number().over(Window.orderBy(sort_order)).alias("position"),
            *output_columns,
        )
    )


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five events ingested, in a deterministic order independent of file layout."""
    return first_events(read_log(spark, data_dir))


def summarise_videos(log: DataFrame) -> DataFrame:
    """Count each video's clean events and distinct users by event type, with its first and last activity times.

    Pre-aggregating by video and user turns the three distinct counts into plain sums.
    """
    has_liked = col("likes") > 0
    has_commented = col("comments") > 0
    return (
        clean_events(log)
        .groupBy("video_id", "user_id")
        .agg(
            count_if(is_type("like")).alias("likes"),
            count_if(is_type("commented")).alias("comments"),
            count_if(is_type("add_tags", "remove_tags")).alias("tag_edits"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .groupBy("video_id")
        .agg(
            F.sum("likes").alias("likes"),
            count_if(has_liked).alias("likers"),
            F.sum("comments").alias("comments"),
            count_if(has_commented).alias("commenters"),
            count_if(has_liked & has_commented).alias("likers_who_comment"),
            F.sum("tag_edits").alias("tag_edits"),
            to_utc(F.min("first")).alias("first_at"),
            to_utc(F.max("last")).alias("last_at"),
        )
    )


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each video's likes, comments, audience and tag edits."""
    return summarise_videos(read_log(spark, data_dir))


def daily_like_trend(log: DataFrame) -> DataFrame:
    """Return ``likes``, ``likes_7d`` and ``likes_to_date`` for each video and UTC date with a like.

    The windows run over daily counts, so each video's partition has at most one row per calendar day.
    """
    window = Window.partitionBy("video_id").orderBy("day")
    return (
        clean_events(log, ["like"])
        .groupBy("video_id", epoch_day(col("timestamp")).alias("day"))
        .agg(count("*").alias("likes"))
        .select(
            "video_id",
            day_to_date(col("day")).alias("like_date"),
            "likes",
            F.sum("likes").over(window.rangeBetween(-6, 0)).alias("likes_7d"),
            F.sum("likes").over(window).alias("likes_to_date"),
        )
    )


def video_like_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily likes per video, with a seven-day rolling sum and a running total."""
    return daily_like_trend(read_log(spark, data_dir))


def cube_by_profile(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``n_events`` and ``n_users`` for every grouping set of country, subscription and event type.

    ``rolled_up`` is a bitmask (country = 4, subscription = 2, event type = 1) that distinguishes subtotals from nulls.
    A user has one country and one subscription, so user counts are additive across both dimensions. Only
    the event type is rolled up per user, and the cube is computed over the small aggregated result.
    """
    per_user_counts = (
        clean_events(log)
        .groupingSets([["user_id", "event"], ["user_id"]], "user_id", "event")
        .agg(count("*").alias("n_events"))
    )
    profiles = profiles.select("user_id", "country", "subscription")
    dimensions = ["country", "subscription", "event"]
    grouping_sets = [
        dimensions,
        ["country", "event"],
        ["subscription", "event"],
        ["event"],
    ]
    return (
        skew_join(per_user_counts, profiles, ["user_id"], "left")
        .groupBy(dimensions)
        .agg(F.sum("n_events").alias("n_events"), count("*").alias("n_users"))
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            grouping_id().alias("subset"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_users").alias("n_users"),
        )
        .withColumn(
            "rolled_up", (col("subset") + isnull("event").cast("int")).cast("int")
        )
        .select("rolled_up", *dimensions, "n_events", "n_users")
    )


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by country, subscription and event type, with every subtotal."""
    return cube_by_profile(read_log(spark, data_dir), read_profiles(spark, data_dir))


def retention_by_cohort(log: DataFrame) -> DataFrame:
    """Return the ``share`` of each cohort that is active at each ``week_offset``. Weeks start on Monday.

    Each user's window partition has one row per active week, so its size is bounded regardless of event volume.
    """
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        select_clean_events(log)
        .select("user_id", _week_start(col("timestamp")).alias("monday"))
        .distinct()
        .withColumn("cohort", F.min("monday").over(Window.partitionBy("user_id")))
        .groupBy(
            day_to_date(col("cohort")).alias("cohort_week"),
            floor_div(col("monday") - col("cohort"), 7)
            .cast("int")
            .alias("week_offset"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("share", col("active_users") / col("cohort_users"))
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    return retention_by_cohort(read_log(spark, data_dir))


def _week_start(epoch_seconds: Column) -> Column:
    """Return the epoch day on which the week starts. Day 0 was a Thursday."""
    day = epoch_day(epoch_seconds)
    return day - pmod(day + 3, 7)
