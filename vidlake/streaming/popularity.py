"""Incrementally update the like-rate and trending-video reports as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    greatest,
    lag,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from vidlake.analytics.engagement import count_likes_over_time
from vidlake.functions.times import DAY, HOUR, to_utc
from vidlake.operators.events import flatten_events, has_both_ids
from vidlake.operators.joins import spread
from vidlake.operators.ordered import top_per_key
from vidlake.sources.tables import KeyedTable
from vidlake.streaming.dedupe import filter_timely_arrivals
from vidlake.streaming.journal import Journal, journal_day
from vidlake.streaming.runner import for_each_batch, replay_log
from vidlake.workspace import checkpointed, new_scratch_path

TRENDING_VIDEOS = 10
TRENDING_WINDOW = DAY
TRENDING_STEP = 3 * HOUR


def like_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``keep_like_rate``."""
    return KeyedTable(spark, path, "bucket BIGINT, likes BIGINT", keys=["bucket"])


def keep_like_rate(log: DataFrame, output: str) -> DataStreamWriter:
    """Maintain exact like counts per time bucket.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated against a journal of all likes.
    """
    table = like_rate_table(log.sparkSession, output)
    journal = Journal(log.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = checkpointed(count_likes_over_time(journal.record(batch, batch_id)[0]))
        counts = table.read_matching(deltas.select("bucket")).unionByName(deltas)
        table.upsert(
            counts.groupBy("bucket").agg(F.sum("likes").alias("likes")), batch_id
        )

    return for_each_batch(flatten_events(log, ["like"]), output, process_batch)


def trending_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``keep_trending_videos``."""
    schema = "window_start TIMESTAMP_NTZ, rank INT, video_id BIGINT, likers BIGINT"
    return KeyedTable(spark, path, schema, keys=["window_start", "rank"])


def keep_trending_videos(log: DataFrame, output: str) -> DataStreamWriter:
    """Maintain the top ten videos per 24-hour sliding window, ranked by distinct users with an on-time like.

    The journal stores one row per user, video and three-hour slide interval instead of a copy for each of
    the eight overlapping windows. Each batch recomputes the rankings of the windows that overlap its days.
    """
    table = trending_table(log.sparkSession, output)
    journal = Journal(
        log.sparkSession, output, "user_id BIGINT, video_id BIGINT, timestamp BIGINT"
    )
    likes = flatten_events(
        log, ["like"], ["user_id", "video_id", "timestamp"], keep=["landed_at"]
    )
    slide_start = col("timestamp") - pmod("timestamp", lit(TRENDING_STEP))
    likes = filter_timely_arrivals(likes.filter(has_both_ids())).withColumn(
        "timestamp", slide_start
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _, days = journal.record(batch, batch_id)
        if not days:
            return
        is_complete = journal_day(col("window_start")).isin(
            [day for day in days if day + 1 in days]
        )
        rankings = _rank_trending_videos(
            _count_likers_by_window(journal.on_days(days)).filter(is_complete)
        )
        table.upsert(
            rankings.withColumn("window_start", to_utc(col("window_start"))), batch_id
        )

    return for_each_batch(likes, output, process_batch)


def stream_like_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the final like-rate report."""
    output = new_scratch_path(spark, "like-rate")
    replay_log(spark, data_dir, lambda log: keep_like_rate(log, output))
    return like_rate_table(spark, output).read()


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the top videos for every window."""
    output = new_scratch_path(spark, "trending")
    replay_log(spark, data_dir, lambda log: keep_trending_videos(log, output))
    return trending_table(spark, output).read()


def _count_likers_by_window(likes: DataFrame) -> DataFrame:
    """Count distinct likers per video and window. Expects distinct likes with times floored to the slide interval.

    A like counts only in windows that do not contain the user's previous like of the same video. Likes with
    the same window range are pre-aggregated before the range is exploded, which limits skew from hot videos.
    """
    previous_timestamp = lag("timestamp").over(
        Window.partitionBy("user_id", "video_id").orderBy("timestamp")
    )
    first_window_start = (
        greatest(col("timestamp") - TRENDING_WINDOW, previous_timestamp) + TRENDING_STEP
    )
    range_counts = (
        likes.withColumn("first", first_window_start)
        .groupBy("video_id", "first", "timestamp")
        .count()
    )
    return (
        spread(range_counts, ["video_id"])
        .withColumn(
            "window_start",
            explode_outer(sequence("first", "timestamp", lit(TRENDING_STEP))),
        )
        .groupBy("window_start", "video_id")
        .agg(F.sum("count").alias("likers"))
    )


def _rank_trending_videos(counts: DataFrame) -> DataFrame:
    return top_per_key(
        counts, ["window_start"], [desc("likers"), "video_id"], TRENDING_VIDEOS
    )
