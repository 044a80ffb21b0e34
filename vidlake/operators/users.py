"""Combine the user snapshot with its update file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit

from vidlake.functions.tags import split_categories
from vidlake.operators.ordered import first_per_key


def union_with_source(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both inputs, adding a ``source`` column set to ``snapshot`` or ``update``."""
    return snapshot.withColumn("source", lit("snapshot")).unionByName(
        updates.withColumn("source", lit("update"))
    )


def latest_per_user(df: DataFrame, sequence_col: str = "seq") -> DataFrame:
    """Return the latest update per id, falling back to its latest snapshot row. Null ids form one group.

    The entire row is selected, so a value cleared by an update is not restored from the snapshot.
    """
    return first_per_key(
        df, ["id"], [(col("source") == "update").desc(), desc(sequence_col)]
    )


def upsert_users(df: DataFrame, sequence_col: str = "seq") -> DataFrame:
    """Upsert updates into the snapshot. Rows with a null id never match and pass through unchanged."""
    has_id = col("id").isNotNull()
    return latest_per_user(df.filter(has_id), sequence_col).unionByName(
        df.filter(~has_id)
    )


def current_profiles(df: DataFrame, sequence_col: str = "seq") -> DataFrame:
    """Return each user's latest row, unvalidated, keyed by ``user_id`` to match the event schema."""
    return latest_per_user(
        df.filter(col("id").isNotNull()), sequence_col
    ).withColumnRenamed("id", "user_id")


def interests(profiles: DataFrame) -> DataFrame:
    """Return one ``user_id, tag`` row for each category in a user's profile."""
    return profiles.select(
        "user_id", explode(split_categories(col("categories"))).alias("tag")
    )
