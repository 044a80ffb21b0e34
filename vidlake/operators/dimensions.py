"""Maintain the user dimension (SCD Type 2) and the video dimension.

A user version is valid from ``effective_start`` (inclusive) to ``effective_end`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit, md5, struct, when

from vidlake.functions.numbers import parse_integer
from vidlake.functions.rules import user_change_rules, video_rules
from vidlake.functions.times import epoch_micros, open_end, to_utc
from vidlake.operators.intervals import LONG_HISTORY_THRESHOLD, lookup_at
from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import (
    Order,
    first_per_key,
    with_lag_lead,
    with_running_total,
)
from vidlake.operators.validation import filter_valid_rows
from vidlake.schemas import USER_ATTRIBUTES

# Users have far fewer videos than events, so for video lookups a scan stays cheaper on much longer histories.
LONG_CREATOR_HISTORY = 600


def feed_precedence() -> Order:
    """Return the tie-break order for the change feed: earliest load first, then its latest row."""
    return ["load_no", desc("seq")]


def file_precedence() -> Order:
    """Return the tie-break order for a load's files: last file first, then its last line."""
    return [desc("file_name"), desc("line_no")]


def version_day() -> Column:
    """Return a version's start date, used to bucket a user's versions for ordering."""
    return col("effective_start").cast("date")


def with_adjacent_versions(
    versions: DataFrame,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag and lead columns from the same user's previous and next versions."""
    return with_lag_lead(
        versions, ["id"], "effective_start", version_day(), previous, following
    )


def compute_scd2_upserts(
    dimension: DataFrame, changes: DataFrame, precedence: Order
) -> DataFrame:
    """Return the user dimension rows to insert (``is_new``) or update for a batch of changes.

    Each valid change starts a version, and a late-arriving change splits the version it falls into.
    Changes with the same user and second are deduplicated by ``precedence``. Stored versions take
    priority, so replaying a batch yields no rows. Only the changed users' histories are read.
    Their end times and active flags are recomputed, which also repairs gaps and overlaps.
    """
    return compute_upserts_from_histories(
        skew_join(dimension, get_changed_user_ids(changes), ["id"], "left_semi"),
        changes,
        precedence,
    )


def get_changed_user_ids(changes: DataFrame) -> DataFrame:
    """Return each distinct ``id`` that has a valid change."""
    return filter_valid_rows(changes, user_change_rules()).select("id").distinct()


def compute_upserts_from_histories(
    histories: DataFrame, changes: DataFrame, precedence: Order
) -> DataFrame:
    """Compute upserts like ``compute_scd2_upserts``, from ``histories`` already filtered to the changed users."""
    new_versions = filter_valid_rows(changes, user_change_rules()).withColumns(
        {
            "user_key": md5(concat_ws("|", "id", "timestamp")),
            "effective_start": to_utc(col("timestamp")),
            "is_new": lit(True),
        }
    )
    candidates = histories.withColumn("is_new", lit(False)).unionByName(
        new_versions, allowMissingColumns=True
    )
    versions = first_per_key(
        candidates, ["id", "effective_start"], ["is_new", *precedence]
    )

    is_latest = col("next_start").isNull()
    effective_end = coalesce("next_start", open_end())
    return (
        with_adjacent_versions(
            versions, following={"next_start": col("effective_start")}
        )
        .filter(
            col("is_new")
            | (col("effective_end") != effective_end)
            | (col("is_active") != is_latest)
        )
        .select(
            "user_key",
            "id",
            *USER_ATTRIBUTES,
            is_latest.alias("is_active"),
            "effective_start",
            effective_end.alias("effective_end"),
            "is_new",
        )
    )


def compact_versions(dimension: DataFrame) -> DataFrame:
    """Merge each run of contiguous versions with identical attributes, counting them in ``n_versions``.

    The merged row keeps the first version's key and start, and the last version's end and active flag.
    """
    start_state = struct(col("effective_start").alias("moment"), *USER_ATTRIBUTES)
    end_state = struct(col("effective_end").alias("moment"), *USER_ATTRIBUTES)
    numbered = with_running_total(
        dimension, ["id"], ["effective_start"], version_day(), lit(1), "position"
    )
    run_boundaries = (
        with_adjacent_versions(
            numbered, previous={"before": end_state}, following={"after": start_state}
        )
        .withColumns(
            {
                "opens": ~start_state.eqNullSafe(col("before")),
                "closes": ~end_state.eqNullSafe(col("after")),
            }
        )
        .filter(col("opens") | col("closes"))
    )
    end_fields = struct("is_active", "effective_end", "position")
    last_version = when(col("closes"), end_fields).otherwise(col("next_edge"))
    return (
        with_adjacent_versions(run_boundaries, following={"next_edge": end_fields})
        .filter("opens")
        .withColumns(
            {
                "is_active": last_version["is_active"],
                "effective_end": last_version["effective_end"],
                "n_versions": last_version["position"] - col("position") + 1,
            }
        )
        .select(*dimension.columns, "n_versions")
    )


def with_user_version(
    df: DataFrame,
    users: DataFrame,
    user_id_col: str,
    timestamp_col: str,
    history_threshold: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add a ``version`` struct with the start, key and country of the user's version as of ``timestamp_col``.

    If versions overlap, the one with the latest start is used. If none matches, ``version`` is null.
    """
    intervals = users.select(
        col("id").alias(user_id_col),
        epoch_micros(col("effective_start")).alias("first"),
        (epoch_micros(col("effective_end")) - 1).alias("last"),
        struct("effective_start", "user_key", "country").alias("value"),
    )
    return lookup_at(
        df,
        intervals,
        [user_id_col],
        epoch_micros(col(timestamp_col)),
        "version",
        history_threshold,
    )


def with_creator_key(videos: DataFrame, users: DataFrame) -> DataFrame:
    """Set ``creator_key`` to the creator's surrogate key as of the video's creation, or null if there is none."""
    return with_creator_key_from_histories(
        videos, skew_join(users, get_creator_ids(videos), ["id"], "left_semi")
    )


def get_creator_ids(videos: DataFrame) -> DataFrame:
    """Return the distinct user ``id`` values of the videos' creators."""
    return videos.select(col("creator_id").alias("id")).distinct()


def with_creator_key_from_histories(
    videos: DataFrame, histories: DataFrame
) -> DataFrame:
    """Set ``creator_key`` like ``with_creator_key``, from ``histories`` already filtered to the creators."""
    enriched_videos = with_user_version(
        videos, histories, "creator_id", "creation_timestamp", LONG_CREATOR_HISTORY
    )
    return enriched_videos.withColumn("creator_key", col("version.user_key")).drop(
        "version"
    )


def validate_and_cast_videos(uploads: DataFrame) -> DataFrame:
    """Keep the staged videos that pass warehouse validation and cast their numeric string columns."""
    return filter_valid_rows(uploads, video_rules("warehouse")).select(
        "id",
        "name",
        "url",
        to_utc(parse_integer(col("creation_timestamp"))).alias("creation_timestamp"),
        parse_integer(col("creator_id")).alias("creator_id"),
        "private",
    )


def get_new_videos(dimension: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the distinct valid, typed uploads whose id is not in the video dimension yet."""
    return skew_join(
        validate_and_cast_videos(uploads),
        dimension.select("id").distinct(),
        ["id"],
        "left_anti",
    ).distinct()
