"""Validate users and videos, quarantine rejected rows, and report rule failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from vidlake.functions.rules import (
    USER_PROFILES,
    Rules,
    user_change_rules,
    user_rules,
    video_rules,
)
from vidlake.operators.dimensions import validate_and_cast_videos
from vidlake.operators.users import latest_per_user
from vidlake.operators.validation import (
    count_failures,
    passes_rules,
    filter_rejected_rows,
    filter_valid_rows,
)
from vidlake.schemas import USER_FIELDS
from vidlake.sources.dataset import read_table, read_user_rows
from vidlake.sources.tables import overwrite_table
from vidlake.workspace import new_scratch_path


def write_quarantine(df: DataFrame, rules: Rules, path: str) -> DataFrame:
    """Write and return the rows that fail any rule, with all their columns plus ``failed_rules``."""
    return overwrite_table(filter_rejected_rows(df, rules), path)


def rejected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the snapshot and update rows that fail strict validation, and return their failed rules."""
    quarantined = write_quarantine(
        read_user_rows(spark, data_dir),
        user_rules("strict"),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined.select("source", "seq", "id", "failed_rules")


def rejected_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged videos that fail warehouse validation, and return them with their failed rules."""
    uploads = read_table(spark, data_dir, "video_uploads")
    return write_quarantine(
        uploads, video_rules("warehouse"), new_scratch_path(spark, "quarantine")
    )


def latest_rejected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's latest row that fails the strict rules. Updates take precedence over the snapshot."""
    rejected = filter_rejected_rows(
        read_user_rows(spark, data_dir), user_rules("strict")
    )
    return latest_per_user(rejected).select(*USER_FIELDS, "source", "seq")


def compare_user_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user rows by their pass/fail results under the three rule sets, to show where the sets disagree."""
    pass_flags = [
        passes_rules(user_rules(profile)).alias(f"passes_{profile}")
        for profile in USER_PROFILES
    ]
    return (
        read_user_rows(spark, data_dir)
        .groupBy("source", *pass_flags)
        .agg(count("*").alias("n_rows"))
    )


def valid_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged user changes that pass warehouse validation; a missing email or flag is allowed."""
    return filter_valid_rows(
        read_table(spark, data_dir, "user_changes"), user_change_rules()
    )


def valid_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged videos that pass warehouse validation, casting their creator and creation time."""
    return validate_and_cast_videos(read_table(spark, data_dir, "video_uploads"))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per staged load and warehouse rule, to show which rules are rejecting rows."""
    rules_by_table = {
        "user_changes": user_change_rules(),
        "video_uploads": video_rules("warehouse"),
    }
    user_failures, video_failures = (
        count_failures(
            read_table(spark, data_dir, name).withColumn("input", lit(name)),
            rules,
            ["input", "load_no"],
        )
        for name, rules in rules_by_table.items()
    )
    return user_failures.unionByName(video_failures)
