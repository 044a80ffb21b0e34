"""Skew-tolerant window operations that avoid sending all rows of a key to one task.

A window partitioned only by key runs each key in a single task. These operators split each key's
rows into chunks, process each chunk, and combine only one or two rows per chunk. ``chunk_expr`` is
any non-null expression that is non-decreasing in the sort order, such as the day of a timestamp.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from vidlake.workspace import checkpointed

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1000 before the shuffle, so a hot key shuffles at most ``limit``
    rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key, with all its columns. Null keys form one group."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk_expr: Column,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add values from each row's previous and following row, as ``lag`` and ``lead`` would.

    ``order_by`` must be unique within a key. One window computes the values within each chunk. A
    second window over the first and last rows of a key's chunks fills them in across chunk boundaries.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order_by)
    boundary_window = Window.partitionBy(*keys, "_inner_chunk").orderBy(order_by)
    offset_specs = [
        (name, lag(value), "_first") for name, value in (previous or {}).items()
    ]
    offset_specs += [
        (name, lead(value), "_last") for name, value in (following or {}).items()
    ]
    within_chunk_cols = {
        name: expr.over(chunk_window) for name, expr, _ in offset_specs
    }
    cross_chunk_cols = {
        name: when(col(flag), expr.over(boundary_window)).otherwise(col(name))
        for name, expr, flag in offset_specs
    }
    boundary_flags = {
        "_first": lag("_chunk").over(chunk_window).isNull(),
        "_last": lead("_chunk").over(chunk_window).isNull(),
    }
    return (
        df.withColumn("_chunk", chunk_expr)
        .withColumns({**boundary_flags, **within_chunk_cols})
        .withColumn("_inner_chunk", when(~col("_first") & ~col("_last"), col("_chunk")))
        .withColumns(cross_chunk_cols)
        .drop("_chunk", "_inner_chunk", "_first", "_last")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    chunk_expr: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` per key, including the current row. Rows with null keys are dropped.

    A left join prevents Spark from broadcasting the rows to the single task that holds their key's offsets.
    """
    chunked = df.filter(
        reduce(operator.and_, map(isnotnull, keys), lit(True))
    ).withColumn("_chunk", chunk_expr)
    offset_window = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.sum(value).alias("_total"))
        .select(
            *keys,
            "_chunk",
            (F.sum("_total").over(offset_window) - col("_total")).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.join(offsets, [*keys, "_chunk"], "left")
        .withColumn(output_col, col("_offset") + F.sum(value).over(running_window))
        .drop("_chunk", "_offset")
    )


def with_row_number(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based row number, ``position``, per non-null key, for a sort order with no natural chunks.

    Range partitions serve as chunks. Their bounds come from a sample, so they are checkpointed.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return with_running_total(
        partitioned, keys, order_by, col("_range"), lit(1), "position"
    ).drop("_range")


def build_active_periods(
    state_events: DataFrame, keys: Sequence[str], chunk_expr: Column
) -> DataFrame:
    """Collapse on/off events into maximal active periods per key.

    ``state_events`` has one row per key and ``timestamp``, with the state ``is_on`` from then on. Keys
    are initially inactive. The result has ``on_at`` and ``off_at``, which is null while the key is active.
    """
    was_on = coalesce("was_on", lit(False))
    states = with_lag_lead(
        state_events, keys, "timestamp", chunk_expr, previous={"was_on": col("is_on")}
    )
    transitions = states.filter(col("is_on") != was_on)
    periods = with_lag_lead(
        transitions,
        keys,
        "timestamp",
        chunk_expr,
        following={"off_at": col("timestamp")},
    )
    return periods.filter("is_on").select(
        *keys, col("timestamp").alias("on_at"), "off_at"
    )
