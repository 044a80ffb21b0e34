"""Like metrics for the first 24 hours after a video's creation, excluding the creator's own likes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    struct,
    when,
)

from vidlake.functions.times import DAY, epoch_day, to_utc
from vidlake.operators.events import select_clean_events, clean_events
from vidlake.operators.joins import skew_join
from vidlake.sources.dataset import read_log
from vidlake.workspace import checkpointed

_EVENT_KEY_COLUMNS = ["user_id", "video_id", "timestamp"]


def count_early_likes(creations: DataFrame, likes: DataFrame) -> DataFrame:
    """Count other users' likes within 24 hours of each creation event, with the time to the first like.

    A video can have many creation events and many likes. To avoid a many-to-many join, both are unioned
    into a per-second timeline for each video and day, and the metrics are computed with running aggregates.
    """
    creations = checkpointed(
        creations.select(_EVENT_KEY_COLUMNS).distinct().withColumn("day", _event_day())
    )
    # A like can fall in the window of a creation event from the same day or the previous day.
    likes = likes.select(
        *_EVENT_KEY_COLUMNS, explode(array(_event_day(), _event_day() - 1)).alias("day")
    )
    likes = checkpointed(_semi_join_creations(likes, creations, ["video_id", "day"]))

    video_keys = ["video_id", "day"]
    creator_keys = ["video_id", "day", "user_id"]
    video_timeline = _with_first_likes(
        _build_timeline(creations, likes, video_keys), video_keys
    )
    creator_timeline = _build_timeline(
        creations, _semi_join_creations(likes, creations, creator_keys), creator_keys
    )
    counts = skew_join(
        creator_timeline.filter("is_creation").select(
            *creator_keys, "timestamp", col("likes_ahead").alias("own_likes")
        ),
        video_timeline.filter("is_creation"),
        [*video_keys, "timestamp"],
    )
    n_early_likes = col("likes_ahead") - col("own_likes")
    first_is_self_like = col("first.user") == col("user_id")
    first_other_like_ts = when(first_is_self_like, col("second_liker")).otherwise(
        col("first.timestamp")
    )
    return counts.select(
        "video_id",
        col("user_id").alias("creator_id"),
        to_utc(col("timestamp")).alias("created_at"),
        n_early_likes.alias("early_likes"),
        when(n_early_likes > 0, first_other_like_ts - col("timestamp")).alias(
            "first_like_seconds"
        ),
    )


def early_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-day like metrics for every video from the full log in one batch."""
    log = read_log(spark, data_dir)
    return count_early_likes(
        select_clean_events(log, ["created"]), clean_events(log, ["like"])
    )


def _event_day() -> Column:
    return epoch_day(col("timestamp"))


def _semi_join_creations(
    likes: DataFrame, creations: DataFrame, keys: list[str]
) -> DataFrame:
    return skew_join(likes, creations.select(keys).distinct(), keys, "left_semi")


def _build_timeline(
    creations: DataFrame, likes: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row per key and second, with the like count for the 24 hours starting at that second.

    Each key spans at most two days, which bounds the window partition size.
    """
    window = Window.partitionBy(keys).orderBy("timestamp")
    likes_through_24h = F.sum("likes").over(
        window.rangeBetween(Window.unboundedPreceding, DAY - 1)
    )
    prior_likes = F.sum("likes").over(window) - col("likes")
    return (
        likes.withColumn("liker", col("user_id"))
        .unionByName(creations, allowMissingColumns=True)
        .groupBy(*keys, "timestamp")
        .agg(
            count("liker").alias("likes"),
            F.min("liker").alias("lowest"),
            F.max("liker").alias("highest"),
            bool_or(isnull("liker")).alias("is_creation"),
        )
        .withColumn("likes_ahead", likes_through_24h - prior_likes)
    )


def _with_first_likes(timeline: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``first`` like at or after each second, and the time of the second distinct liker (``second_liker``).

    For any creator, the first like from another user is one of these two.
    """
    desc_window = Window.partitionBy(keys).orderBy(desc("timestamp"))
    like = when(col("likes") > 0, struct("timestamp", col("lowest").alias("user")))
    liker_change_ts = when(col("lowest") != col("highest"), col("timestamp")).when(
        col("lowest") != col("next.user"), col("next.timestamp")
    )
    return timeline.withColumns(
        {
            "first": F.min(like).over(desc_window),
            "next": F.min(like).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).withColumn("second_liker", F.min(liker_change_ts).over(desc_window))
