"""Reconcile the raw, unvalidated user snapshot, update file and change feed.

Full-row comparisons use the seven user columns and are null-safe. Null does not equal the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.operators.joins import skew_join, null_safe_anti_join
from vidlake.operators.users import upsert_users
from vidlake.schemas import USER_FIELDS
from vidlake.sources.dataset import read_table, read_user_rows


def superseded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that the update file would replace."""
    snapshot = read_table(spark, data_dir, "site_users")
    updated_ids = read_table(spark, data_dir, "user_updates").select("id").distinct()
    return skew_join(snapshot, updated_ids, ["id"], "left_semi").select(
        snapshot.columns
    )


def upserted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update file into the snapshot, recording each user's ``source`` and source row."""
    return upsert_users(read_user_rows(spark, data_dir))


def union_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the snapshot and the update file."""
    return read_user_rows(spark, data_dir).select(*USER_FIELDS).distinct()


def changed_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct update rows that are not already in the snapshot."""
    updates = (
        read_table(spark, data_dir, "user_updates").select(*USER_FIELDS).distinct()
    )
    return null_safe_anti_join(
        updates,
        read_table(spark, data_dir, "site_users").select(*USER_FIELDS).distinct(),
    )


def unmatched_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed rows that match neither user file, keeping duplicates."""
    changes = read_table(spark, data_dir, "user_changes").select(*USER_FIELDS)
    return null_safe_anti_join(changes, union_user_files(spark, data_dir))
