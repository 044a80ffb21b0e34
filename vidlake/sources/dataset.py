"""Readers for the site's raw tables, each stored as a ``<table>.parquet`` file or directory under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake import schemas
from vidlake.operators.users import current_profiles, union_with_source

TABLES = {
    "activity_log": schemas.ACTIVITY_LOG,
    "site_users": f"seq BIGINT, {schemas.USER}",
    "user_updates": f"seq BIGINT, {schemas.USER}",
    "user_changes": schemas.USER_CHANGE,
    "video_uploads": f"{schemas.VIDEO}, load_no INT",
    "stored_users": schemas.DIM_USER,
    "stored_videos": schemas.DIM_VIDEO,
    "user_lines": schemas.RECORDED_LINE,
    "video_lines": schemas.RECORDED_LINE,
    "event_lines": schemas.RECORDED_LINE,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log without flattening envelopes."""
    return read_table(spark, data_dir, "activity_log")


def read_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the user snapshot and the update file, tagging each row with its ``source``."""
    return union_with_source(
        read_table(spark, data_dir, "site_users"),
        read_table(spark, data_dir, "user_updates"),
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each user's current profile."""
    return current_profiles(read_user_rows(spark, data_dir))
