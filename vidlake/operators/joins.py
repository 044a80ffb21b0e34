"""Joins that stay parallel when the join keys are skewed."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vidlake.workspace import checkpoint_lookup_table, get_shuffle_partitions

ROWS_PER_SALT = 256
ROWS_PER_TASK = 1_000_000


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join many ``facts`` per key to few ``lookup`` rows. A hot key can be split, and facts are never broadcast.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Grouping the lookup side by the
    key just before the join, or grouping by the key right after it, silently disables this. Adding a
    hash of the key to the join keys matches the same rows but gives the join its own partitioning.
    """
    fact_types, lookup_types = (
        [dict(df.dtypes)[key] for key in keys] for df in (facts, lookup)
    )
    if fact_types != lookup_types:
        raise TypeError(
            f"keys hash alike only in equal types, but {keys} are {fact_types} and {lookup_types}"
        )
    # The seed prevents successive joins on the same key from sharing a partitioning.
    seed = zlib.crc32(",".join([how, *facts.columns, *lookup.columns]).encode())
    key_hash = F.hash(*keys, lit(seed))
    return _join_without_left_broadcast(
        facts.withColumn("_route", key_hash),
        lookup.withColumn("_route", key_hash),
        keys,
        how,
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-many inner or left join, salting hot keys to distribute their output across tasks.

    A hot key produces far more rows than it reads, which skew detection based on input size misses.
    Its left rows are salted into small groups, and its right rows are replicated for each salt.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    salt_counts = checkpoint_lookup_table(salt_counts.filter(col("_salts") > 1))
    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*left.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_left = (
        skew_join(left, salt_counts, keys, "left")
        .withColumn("_route", row_salt)
        .drop("_salts")
    )
    replicated_right = (
        skew_join(right, salt_counts, keys, "left")
        .withColumn("_route", all_salts)
        .drop("_salts")
    )
    return _join_without_left_broadcast(
        spread(salted_left, [*keys, "_route"]), replicated_right, keys, how
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Anti join ``left`` to the distinct rows in ``right`` on all columns, treating nulls as equal.

    Unlike ``subtract``, this preserves duplicates among the remaining rows. Unlike ``exceptAll``, it
    removes every occurrence of a matching row.
    """
    row_struct = struct(*left.columns).alias("_row")
    return skew_join(
        left.select(row_struct), right.select(row_struct), ["_row"], "left_anti"
    ).select("_row.*")


def spread(df: DataFrame, keys: Sequence[str], n_output_rows: int = 0) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies them.

    An explicit partition count prevents AQE from coalescing the small input into a few tasks.
    If the step's ``n_output_rows`` is known, the count is raised so that each task's output fits in memory.
    """
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), n_output_rows // ROWS_PER_TASK),
        *keys,
    )


def _join_without_left_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the keys and the non-null ``_route`` so that only the right side can be broadcast.

    Spark estimates size from compressed files and ignores explodes, so an inner join can broadcast
    millions of narrow fact rows. An inner join is therefore written as a filtered left join. The optimizer
    would convert it back given a filter on the right side alone, so right-side columns are wrapped in
    an expression that references both sides.
    """
    # Put ``_route`` first: sorting compares integers much faster than structs or long strings.
    join_keys = ["_route", *keys]
    if how != "inner":
        return left.join(right, join_keys, how).drop("_route")
    is_matched = col("_route").eqNullSafe(col("_echo"))
    right_cols = [
        when(is_matched, col(name)).alias(name)
        for name in right.columns
        if name not in join_keys
    ]
    joined = left.join(right.withColumn("_echo", col("_route")), join_keys, "left")
    return joined.filter(is_matched).select(*left.columns, *right_cols).drop("_route")
