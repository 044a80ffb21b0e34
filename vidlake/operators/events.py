"""Views of the activity log: flattened events, deduplicated events, likes and creators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count

from vidlake.functions.times import DAY, epoch_floor, is_plausible
from vidlake.operators.ordered import first_per_key
from vidlake.schemas import EVENT_FIELDS, EVENT_TYPES


def flatten_events(
    log: DataFrame,
    event_types: Sequence[str] | None = None,
    fields: Sequence[str] = EVENT_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten envelopes into their child events in a single scan.

    Events are filtered to ``event_types``, if given. Only ``fields`` are read, including inside
    envelopes, and child events inherit the log columns in ``keep``. A null child produces a
    row of nulls. A log without an ``events`` column is treated as already flat.
    """
    if "events" in log.columns:
        log = _explode_envelopes(log, list(dict.fromkeys([*fields, "event"])), keep)
    if event_types:
        log = log.filter(is_type(*event_types))
    return log.select(*fields, *keep)


def deduplicate_events(
    log: DataFrame, event_types: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate events on all six fields, since events have no id."""
    return flatten_events(log, event_types).dropna("all").distinct()


def select_clean_events(
    log: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Select the ids, type and timestamp of valid events, without deduplicating or reading text columns."""
    return flatten_events(
        log, event_types, ["user_id", "video_id", "event", "timestamp"]
    ).filter(is_clean())


def clean_events(log: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Return the distinct events that have a known type, both ids and a plausible timestamp."""
    return flatten_events(log, event_types).filter(is_clean()).distinct()


def like_pairs(log: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, video_id`` pairs from like events."""
    return (
        flatten_events(log, ["like"], ["user_id", "video_id"])
        .filter(has_both_ids())
        .distinct()
    )


def count_likers(likes: DataFrame) -> DataFrame:
    """Count each video's ``likers``, given distinct user-video pairs."""
    return likes.groupBy("video_id").agg(count("*").alias("likers"))


def video_creators(log: DataFrame) -> DataFrame:
    """Return each video's ``creator_id`` from its earliest creation event, breaking ties by lowest user id."""
    creations = flatten_events(
        log, ["created"], ["user_id", "video_id", "timestamp"]
    ).filter(has_both_ids())
    earliest = first_per_key(
        creations, ["video_id"], [asc_nulls_last("timestamp"), "user_id"]
    )
    return earliest.select("video_id", col("user_id").alias("creator_id"))


def is_type(*event_types: str) -> Column:
    """Check whether an event's type exactly matches one of ``event_types``."""
    return col("event").isin(*event_types)


def has_both_ids() -> Column:
    """Check whether ``user_id`` and ``video_id`` are both non-null."""
    return col("user_id").isNotNull() & col("video_id").isNotNull()


def is_clean() -> Column:
    """Check whether an event has both ids and a timestamp within 1970-2099."""
    return has_both_ids() & is_plausible(col("timestamp"))


def is_timely() -> Column:
    """Check whether an event's ingestion delay is non-negative and less than a day. Never null."""
    landed_epoch = epoch_floor(col("landed_at"))
    return (
        col("timestamp").between(landed_epoch - DAY + 1, landed_epoch).eqNullSafe(True)
    )


def _explode_envelopes(
    log: DataFrame, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode envelopes, passing the far more common flat rows through without wrapping them in arrays.

    Child fields are projected first because Spark does not prune nested columns through an explode.
    """
    child_fields = ", ".join(f"events.{field}" for field in fields)
    return (
        log.selectExpr(
            *keep,
            *fields,
            f"arrays_zip({child_fields}) AS children",
            "events.event IS NULL AS is_plain",
        )
        .selectExpr("*", "posexplode_outer(children) AS (index, child)")
        .filter("is_plain OR index IS NOT NULL")
        .selectExpr(
            *keep,
            *[f"IF(is_plain, {field}, child.{field}) AS {field}" for field in fields],
        )
    )
