"""Engagement job that reads event and user files and writes three reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vidlake.analytics.affinity import compute_like_affinity
from vidlake.analytics.engagement import (
    aggregate_by_event_type,
    aggregate_likes_by_bucket,
)
from vidlake.operators.events import is_type
from vidlake.operators.users import current_profiles
from vidlake.plans.event_validation import read_valid_events
from vidlake.plans.user_files import read_user_files, with_integer_id
from vidlake.sources.lines import Files
from vidlake.sources.replay import export_user_files, restore_recorded_files
from vidlake.sources.tables import overwrite_table
from vidlake.workspace import (
    checkpointed,
    map_concurrently,
    new_scratch_path,
    run_concurrently,
)


def run_engagement_reports(
    spark: SparkSession,
    events: Files,
    snapshot: str,
    updates: str,
    output: str,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Write the ``event_types``, ``like_rate`` and ``tag_affinity`` reports under ``output``.

    ``events`` are JSON Lines files; ``snapshot`` and ``updates`` are user CSV inputs.
    The JSON is parsed and deduplicated once for all three reports.
    """
    log, users = run_concurrently(
        spark,
        lambda: checkpointed(
            read_valid_events(spark, events).distinct().drop("comment")
        ),
        lambda: read_user_files(spark, snapshot, updates, multiline),
    )
    profiles = current_profiles(with_integer_id(users), "arrival")
    reports = {
        "event_types": aggregate_by_event_type(log),
        "like_rate": aggregate_likes_by_bucket(log.filter(is_type("like"))).orderBy(
            "bucket"
        ),
        "tag_affinity": compute_like_affinity(
            log.filter(is_type("like")), log, profiles
        ).orderBy("user_id"),
    }
    return dict(
        map_concurrently(
            spark,
            lambda name: (name, overwrite_table(reports[name], f"{output}/{name}")),
            reports,
        )
    )


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the engagement job on the recorded files and union its three reports under a common schema."""
    events = restore_recorded_files(spark, data_dir, "events")
    snapshot, updates = export_user_files(spark, data_dir)
    reports = run_engagement_reports(
        spark,
        events,
        snapshot,
        updates,
        new_scratch_path(spark, "reports"),
        multiline=True,
    )
    return reduce(
        DataFrame.unionByName,
        [_to_common_schema(name, report) for name, report in reports.items()],
    )


def _to_common_schema(name: str, report: DataFrame) -> DataFrame:
    item_col, count_col = report.columns[:2]
    return report.select(
        lit(name).alias("report"),
        col(item_col).cast("string").alias("item"),
        col(count_col).alias("n"),
        (
            col("count_diff") if name == "tag_affinity" else lit(None).cast("bigint")
        ).alias("n_diff"),
    )
