"""Sessionization: group a user's consecutive events that are at most 30 minutes apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, when

from vidlake.functions.numbers import floor_div
from vidlake.functions.times import to_utc
from vidlake.operators.events import clean_events, is_type
from vidlake.operators.joins import skew_join
from vidlake.sources.dataset import read_log

GAP_SECONDS = 1800


def slot_of(epoch: Column) -> Column:
    """Bucket epoch seconds into 30-minute slots. A user's events in the same slot share a session."""
    return floor_div(epoch, GAP_SECONDS)


def compute_slot_bounds(events: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` event timestamps per user and ``slot``."""
    slots = events.groupBy("user_id", slot_of(col("timestamp")).alias("slot"))
    return slots.agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )


def sessionize(events: DataFrame, slot_bounds: DataFrame | None = None) -> DataFrame:
    """Aggregate cleaned, deduplicated events by session.

    Session boundaries are computed over slots rather than events, so the window processes at most
    48 slots per user per day, and the events themselves are only joined and aggregated.

    Pass precomputed ``slot_bounds`` (see ``compute_slot_bounds``) to save a scan of the events. A slot may have
    multiple rows of bounds, and they may extend up to the boundaries of the enclosing session.
    """
    slotted_events = events.select(
        "user_id",
        "video_id",
        "event",
        "timestamp",
        slot_of(col("timestamp")).alias("slot"),
    )
    window = Window.partitionBy("user_id").orderBy("slot", "first")
    prev_max_ts = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = col("first") - prev_max_ts <= GAP_SECONDS
    is_next_slot = ~col("slot").eqNullSafe(lag("slot").over(window))
    session_starts = (
        (compute_slot_bounds(events) if slot_bounds is None else slot_bounds)
        .withColumns(
            {
                "opened": when(~is_same_session.eqNullSafe(True), col("first")),
                "is_next_slot": is_next_slot,
            }
        )
        .withColumn("session_start", to_utc(F.max("opened").over(window)))
        .filter("is_next_slot")
        .select("user_id", "slot", "session_start")
    )
    # There are nearly as many slots as events, so prevent a broadcast join regardless of the size estimate.
    return (
        skew_join(slotted_events, session_starts.hint("merge"), ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            to_utc(F.max("timestamp")).alias("session_end"),
            count("*").alias("n_events"),
            count_if(is_type("like")).alias("likes"),
            count_distinct("video_id").alias("n_videos"),
        )
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full log in one batch, with event, like and video counts per session."""
    return sessionize(clean_events(read_log(spark, data_dir)))
