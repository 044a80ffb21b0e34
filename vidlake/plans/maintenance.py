"""Maintenance jobs that compact or repair a dimension and write the result as a new table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vidlake.operators.dimensions import compact_versions, with_creator_key
from vidlake.sources.dataset import read_table
from vidlake.sources.tables import overwrite_table
from vidlake.workspace import checkpointed, new_scratch_path


def repair_creator_keys(videos: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Write the video dimension with recomputed creator keys, and return the keys that changed.

    Loads never update an existing video, so its creator key goes stale when a late-arriving user
    change splits the version that it references.
    """
    rekeyed = checkpointed(
        with_creator_key(videos.withColumn("old_key", col("creator_key")), users)
    )
    overwrite_table(rekeyed.select(videos.columns), output)
    repaired = rekeyed.filter(~col("creator_key").eqNullSafe(col("old_key")))
    return repaired.select(
        "id", "creator_id", "old_key", col("creator_key").alias("new_key")
    )


def compact_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove no-op versions from the stored user dimension, then write and return the result."""
    compacted = compact_versions(read_table(spark, data_dir, "stored_users"))
    return overwrite_table(compacted, new_scratch_path(spark, "dim-users"))


def refresh_creator_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the creator keys of the stored videos and return each changed row's old and new key."""
    videos = read_table(spark, data_dir, "stored_videos")
    users = read_table(spark, data_dir, "stored_users")
    return repair_creator_keys(videos, users, new_scratch_path(spark, "dim-videos"))
