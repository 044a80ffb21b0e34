"""Derive video tags from creation and tag edit events, as one row per video and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, explode

from vidlake.functions.times import epoch_day
from vidlake.operators.events import flatten_events, is_type
from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import build_active_periods

TAGGING_TYPES = ("created", "add_tags")
# To limit fan-out, videos with more tags than this never have their likes joined directly to their tags.
TAG_COUNT_THRESHOLD = 64


def created_videos(log: DataFrame) -> DataFrame:
    """Return each ``video_id`` that has a creation event."""
    return flatten_events(log, ["created"], ["video_id"]).dropna().distinct()


def given_tags(log: DataFrame) -> DataFrame:
    """Return the distinct ``video_id, tag`` pairs set at creation or added later. Removals are ignored."""
    events = flatten_events(log, TAGGING_TYPES, ["video_id", "tags"])
    return events.select("video_id", explode("tags").alias("tag")).dropna().distinct()


def catalogue_tags(log: DataFrame) -> DataFrame:
    """Return the non-empty tags ever assigned to videos that have a creation event."""
    return skew_join(
        given_tags(log).filter(col("tag") != ""),
        created_videos(log),
        ["video_id"],
        "left_semi",
    )


def get_tag_changes(log: DataFrame) -> DataFrame:
    """Return ``video_id, tag, timestamp, is_on`` for each tag in a timestamped creation or edit event."""
    events = flatten_events(
        log, [*TAGGING_TYPES, "remove_tags"], ["video_id", "event", "timestamp", "tags"]
    )
    return events.select(
        "video_id",
        explode("tags").alias("tag"),
        "timestamp",
        is_type(*TAGGING_TYPES).alias("is_on"),
    ).dropna()


def build_tag_periods(log: DataFrame) -> DataFrame:
    """Return when each tag was added to a video (``on_at``) and removed (``off_at``, or null).

    If a tag is both added and removed in the same second, the removal takes precedence.
    """
    keys = ["video_id", "tag"]
    tag_states = (
        get_tag_changes(log)
        .groupBy(*keys, "timestamp")
        .agg(bool_and("is_on").alias("is_on"))
    )
    return build_active_periods(tag_states, keys, epoch_day(col("timestamp")))
