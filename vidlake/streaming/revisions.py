"""Streaming reports that update earlier results when events arrive arbitrarily late.

A watermark would drop such events. These jobs instead store deduplicated events in a table next to
the report and recompute only the rows that each batch can affect.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from vidlake.analytics.affinity import compute_like_affinity
from vidlake.analytics.first_day import count_early_likes
from vidlake.analytics.sessions import (
    GAP_SECONDS,
    sessionize,
    slot_of,
    compute_slot_bounds,
)
from vidlake.functions.times import DAY, epoch_day, epoch_floor, to_utc
from vidlake.operators.events import flatten_events, has_both_ids, is_clean, is_type
from vidlake.operators.joins import skew_join, null_safe_anti_join
from vidlake.operators.tagging import TAGGING_TYPES, given_tags
from vidlake.schemas import EVENT_TYPES
from vidlake.sources.dataset import read_profiles
from vidlake.sources.tables import KeyedTable, TieredTable
from vidlake.streaming.journal import Journal, include_adjacent_days
from vidlake.streaming.runner import for_each_batch, replay_log
from vidlake.workspace import (
    checkpointed,
    checkpoint_and_count,
    checkpoint_with_metrics,
    new_scratch_path,
)

VIDEO_BUCKETS = 16
MAX_TIME_RANGES = 16
MAX_BROADCAST_SLOTS = 100_000


def affinity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``maintain_tag_affinity``."""
    return KeyedTable(
        spark,
        path,
        "user_id BIGINT, count_same BIGINT, count_diff BIGINT",
        keys=["user_id"],
    )


def maintain_tag_affinity(
    log: DataFrame, profiles: DataFrame, output: str, n_buckets: int = VIDEO_BUCKETS
) -> DataStreamWriter:
    """Incrementally maintain the tag affinity report for static user profiles.

    The report is a sum over likes. Each batch adds its new likes, and retracts and recomputes earlier
    likes only for videos that gain a creator or tag. Likes and these video attributes are stored as ids
    only, hash-partitioned by video into ``n_buckets``, which must never change between runs.
    """
    spark = log.sparkSession
    table = affinity_table(log.sparkSession, output)
    journal = Journal(spark, output)
    likes_schema = "user_id BIGINT, video_id BIGINT, bucket INT"
    attrs_schema = f"{likes_schema}, event STRING, tags ARRAY<STRING>"
    likes_table = TieredTable(
        spark, f"{output}/likes", likes_schema, "bucket", ["video_id"]
    )
    attrs_table = TieredTable(
        spark, f"{output}/traits", attrs_schema, "bucket", ["video_id"]
    )
    profiles = checkpointed(profiles.select("user_id", "categories"))
    bucket = pmod(F.hash("video_id"), lit(n_buckets))
    buckets = collect_set("bucket")
    count_columns = ["count_same", "count_diff"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def read_history(
            state_table: TieredTable, videos: DataFrame, bucket_ids: list[int]
        ) -> tuple[DataFrame, int]:
            rows = state_table.read_partitions(bucket_ids, before=batch_id)
            return checkpoint_and_count(
                skew_join(
                    rows,
                    videos.select("video_id").distinct(),
                    ["video_id"],
                    "left_semi",
                )
            )

        batch = checkpointed(batch)
        new_events = journal.record(batch, batch_id)[0].withColumn("bucket", bucket)
        # A duplicate event only carries known attributes, so only likes need the deduplicated events.
        videos, video_metrics = checkpoint_with_metrics(
            _reduce_events_by_video(batch).withColumn("bucket", bucket), buckets=buckets
        )
        prior_attrs = read_history(attrs_table, videos, video_metrics["buckets"])[
            0
        ].select(attrs_table.columns)
        batch_attrs = (
            _extract_video_attributes(videos)
            .withColumn("bucket", bucket)
            .select(attrs_table.columns)
        )
        new_attrs, attr_metrics = checkpoint_with_metrics(
            null_safe_anti_join(batch_attrs, prior_attrs), buckets=buckets
        )
        new_likes = new_events.filter(is_type("like") & has_both_ids()).select(
            likes_table.columns
        )
        for state_table, rows in ((likes_table, new_likes), (attrs_table, new_attrs)):
            state_table.append(
                rows.hint("rebalance", "bucket").sortWithinPartitions(
                    "bucket", "video_id"
                ),
                batch_id,
            )

        affected_likes, n_affected_likes = read_history(
            likes_table, new_attrs, attr_metrics["buckets"]
        )
        deltas = compute_like_affinity(
            likes_table.read_batch(batch_id).unionByName(affected_likes),
            prior_attrs.union(new_attrs),
            profiles,
        )
        if n_affected_likes:
            retractions = compute_like_affinity(affected_likes, prior_attrs, profiles)
            deltas = deltas.unionByName(
                retractions.withColumns({name: -col(name) for name in count_columns})
            )
        deltas = checkpointed(deltas)
        totals = (
            table.read_matching(deltas.select("user_id").distinct())
            .unionByName(deltas)
            .groupBy("user_id")
            .agg(*[F.sum(name).alias(name) for name in count_columns])
        )
        table.upsert(
            totals, batch_id, delete_when=col("count_same") + col("count_diff") == 0
        )

    return for_each_batch(
        flatten_events(log, ["like", *TAGGING_TYPES]).filter(isnotnull("video_id")),
        output,
        process_batch,
    )


def early_likes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``keep_early_likes``."""
    schema = "video_id BIGINT, creator_id BIGINT, created_at TIMESTAMP_NTZ, early_likes BIGINT, first_like_seconds BIGINT"
    return KeyedTable(
        spark, path, schema, keys=["video_id", "creator_id", "created_at"]
    )


def keep_early_likes(log: DataFrame, output: str) -> DataStreamWriter:
    """Maintain first-day like counts per video creation event, even if the likes arrive first."""
    table = early_likes_table(log.sparkSession, output)
    journal = Journal(log.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events, days = journal.record(batch, batch_id)
        affected_keys = new_events.select(
            "video_id", explode(array(col("day") - 1, "day")).alias("day")
        ).distinct()
        events = journal.on_days(days).drop("tags", "comment")
        creations = skew_join(
            events.filter(is_type("created")),
            affected_keys,
            ["video_id", "day"],
            "left_semi",
        )
        table.upsert(
            count_early_likes(creations, events.filter(is_type("like"))), batch_id
        )

    return for_each_batch(
        flatten_events(log, ["created", "like"]).filter(is_clean()),
        output,
        process_batch,
    )


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``keep_sessions``."""
    schema = (
        "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, "
        "n_events BIGINT, likes BIGINT, n_videos BIGINT"
    )
    return KeyedTable(
        spark,
        path,
        schema,
        keys=["user_id", "session_start"],
        sort_by=["session_start"],
    )


def keep_sessions(log: DataFrame, output: str) -> DataStreamWriter:
    """Incrementally maintain user sessions.

    A new event can only extend or merge sessions in its own 30-minute slot and the two adjacent slots.
    Those sessions are rebuilt from their events, and rows with an obsolete start time are deleted. A duplicate
    event reopens its original session, so the events read for the rebuild can also deduplicate the batch.
    """
    table = sessions_table(log.sparkSession, output)
    journal = Journal(log.sparkSession, output)
    fields = ["user_id", "video_id", "event", "timestamp"]
    join_keys = ["user_id", "slot"]
    slot = col("slot")
    event_slot = slot_of(col("timestamp"))
    slot_day = epoch_day(slot * GAP_SECONDS)
    slot_aggregates = {"days": collect_set(slot_day), "n_slots": count("*")}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpointed(batch)
        slot_bounds, batch_metrics = checkpoint_with_metrics(
            compute_slot_bounds(batch), **slot_aggregates
        )
        candidate_slots = slot_bounds.select(
            "user_id", explode(sequence(slot - 1, slot + 1)).alias("slot")
        )
        candidate_slots = _broadcast_slots_if_small(
            candidate_slots, 3 * batch_metrics["n_slots"]
        )
        stored_sessions = (
            table.read()
            .filter(
                _session_pruning_predicate(include_adjacent_days(batch_metrics["days"]))
            )
            .select(*table.keys, "session_end")
        )
        affected_sessions = (
            stored_sessions.select("*", _explode_session_slots())
            .join(candidate_slots, join_keys, "left_semi")
            .drop("slot")
            .distinct()
        )
        session_slots, session_metrics = checkpoint_with_metrics(
            affected_sessions.select(
                "user_id", _explode_session_slots(), *_session_bounds()
            ),
            **slot_aggregates,
        )

        history = journal.on_days(session_metrics["days"], before=batch_id).withColumn(
            "slot", event_slot
        )
        slot_keys = _broadcast_slots_if_small(
            session_slots.select(join_keys), session_metrics["n_slots"]
        )
        prior_events = skew_join(history, slot_keys, join_keys, "left_semi").drop(
            "slot"
        )
        preloaded = None
        # Deduplication also compares tags and comments, which cost more to shuffle than to reread.
        if session_metrics["n_slots"] <= MAX_BROADCAST_SLOTS:
            prior_events = preloaded = checkpoint_and_count(prior_events)[0]
        new_events, _ = journal.record(batch, batch_id, preloaded)

        rebuilt_sessions = sessionize(
            prior_events.select(fields).union(new_events.select(fields)),
            slot_bounds.unionByName(session_slots),
        )
        first_slots = session_slots.filter(slot == slot_of(col("first")))
        old_keys = first_slots.select(
            "user_id", to_utc(col("first")).alias("session_start")
        )
        table.upsert(
            rebuilt_sessions.join(old_keys, table.keys, "full"),
            batch_id,
            delete_when=isnull("n_events"),
        )

    return for_each_batch(
        flatten_events(log, EVENT_TYPES).filter(is_clean()), output, process_batch
    )


def stream_tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the final tag affinity report."""
    output = new_scratch_path(spark, "tag-affinity")
    profiles = read_profiles(spark, data_dir)
    replay_log(
        spark, data_dir, lambda log: maintain_tag_affinity(log, profiles, output)
    )
    return affinity_table(spark, output).read()


def stream_early_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return first-day like counts for every video creation event."""
    output = new_scratch_path(spark, "early-likes")
    replay_log(spark, data_dir, lambda log: keep_early_likes(log, output))
    return early_likes_table(spark, output).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return all sessions, including those still open."""
    output = new_scratch_path(spark, "sessions")
    replay_log(spark, data_dir, lambda log: keep_sessions(log, output))
    return sessions_table(spark, output).read()


def _reduce_events_by_video(events: DataFrame) -> DataFrame:
    """Select each video's distinct creators and assigned tags, collapsing all its likes into one row."""
    creator = when(is_type("created"), col("user_id")).alias("user_id")
    tags = when(is_type(*TAGGING_TYPES), col("tags")).alias("tags")
    return events.select(creator, "video_id", "event", tags).distinct()


def _extract_video_attributes(events: DataFrame) -> DataFrame:
    """Return one untagged ``created`` row per video and creator, and one ``add_tags`` row per video and tag."""
    creations = (
        events.filter(is_type("created"))
        .select("user_id", "video_id", "event")
        .distinct()
    )
    additions = given_tags(events).select(
        "video_id", lit("add_tags").alias("event"), array("tag").alias("tags")
    )
    return creations.unionByName(additions, allowMissingColumns=True)


def _session_bounds() -> list[Column]:
    return [
        epoch_floor(col("session_start")).alias("first"),
        epoch_floor(col("session_end")).alias("last"),
    ]


def _session_pruning_predicate(days: Collection[int]) -> Column:
    """Build a pushdown predicate for sessions overlapping ``days``. The oldest ranges are merged to cap its size."""
    start_days = sorted(day for day in days if day - 1 not in days)
    end_days = sorted(day for day in days if day + 1 not in days)[-MAX_TIME_RANGES:]
    ranges = zip(start_days[:1] + start_days[1:][1 - MAX_TIME_RANGES :], end_days)
    start = col("session_start")
    end = col("session_end")
    overlaps = [
        (end >= to_utc(lit(start_day * DAY)))
        & (start < to_utc(lit(end_day * DAY + DAY)))
        for start_day, end_day in ranges
    ]
    return reduce(operator.or_, overlaps, lit(False))


def _explode_session_slots() -> Column:
    return explode(sequence(*map(slot_of, _session_bounds()))).alias("slot")


def _broadcast_slots_if_small(slots: DataFrame, n_slots: int) -> DataFrame:
    """Hint a broadcast or sort-merge join by row count, since Spark estimates size from the compressed source files."""
    return slots.hint("broadcast" if n_slots <= MAX_BROADCAST_SLOTS else "merge")
