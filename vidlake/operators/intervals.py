"""Point-in-time lookup in per-key histories that may have gaps and overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_add,
    when,
)

from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import top_per_key
from vidlake.workspace import (
    checkpointed,
    checkpoint_and_count,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
)

LONG_HISTORY_THRESHOLD = 64
POINT_COUNT_THRESHOLD = 20_000


def lookup_at(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    name: str,
    history_threshold: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` among the key's intervals that contain ``as_of``.

    ``intervals`` has the keys, the inclusive BIGINT bounds ``first`` and ``last``, and an
    orderable ``value``. Input rows are never dropped or duplicated; unmatched rows get null.

    A join on the key with a range filter compares every row with every interval of its key, which
    is quadratic for a hot key. Only short histories are therefore scanned, as one small array per key.
    Keys with at least ``history_threshold`` intervals have their full history searched through aligned
    time blocks, in at most 64 steps per distinct lookup point. If there are many such points, only the
    interval boundaries, where the result can change, are searched.
    """
    intervals = intervals.filter(col("first") <= col("last"))
    df = df.withColumn("_at", as_of)
    # The limit only avoids collecting long histories; a key that reaches it is flagged with a null history.
    short_history = when(
        count("*") < history_threshold, collect_list(struct("value", "first", "last"))
    )
    histories, metrics = checkpoint_with_metrics(
        top_per_key(intervals, keys, ["first"], history_threshold)
        .groupBy(*keys)
        .agg(short_history.alias("_history")),
        n_long=count_if(isnull("_history")),
    )
    matching_intervals = F.filter(
        "_history",
        lambda interval: col("_at").between(interval["first"], interval["last"]),
    )
    max_value = array_max(matching_intervals)["value"].alias(name)
    scan_results = skew_join(df, histories, keys, "left").select(*df.columns, max_value)
    if not metrics["n_long"]:
        return scan_results.drop("_at")

    long_history_keys = checkpoint_lookup_table(
        histories.filter(isnull("_history")).select(*keys)
    )
    points, n_points = checkpoint_and_count(
        skew_join(
            df.select(*keys, "_at"), long_history_keys, keys, "left_semi"
        ).distinct()
    )
    search_fn = (
        _asof_join_boundaries if n_points > POINT_COUNT_THRESHOLD else _search_blocks
    )
    search_results = search_fn(
        points, skew_join(intervals, long_history_keys, keys, "left_semi"), keys
    )
    return (
        skew_join(
            scan_results,
            checkpoint_lookup_table(search_results),
            [*keys, "_at"],
            "left",
        )
        .withColumn(name, coalesce(name, "_found"))
        .drop("_at", "_found")
    )


def _asof_join_boundaries(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join each point to the value at the latest boundary (``first`` or ``last + 1``) at or before it.

    Points and boundaries are range-partitioned together, and each partition's last boundary is carried forward.
    """
    intervals = checkpointed(intervals)
    boundary_col = explode(array("first", try_add("last", lit(1)))).alias("_at")
    boundaries = (
        intervals.select(*keys, boundary_col).filter(isnotnull("_at")).distinct()
    )
    timeline = boundaries.withColumn("_change", col("_at")).unionByName(
        points, allowMissingColumns=True
    )
    timeline = checkpointed(
        timeline.repartitionByRange(*keys, "_at").withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_boundaries = (
        timeline.groupBy(*keys, "_range")
        .agg(F.max("_change").alias("_change"))
        .select(
            *keys,
            "_range",
            F.max("_change").over(preceding_ranges_window).alias("_earlier"),
        )
    )
    latest_boundary = coalesce(
        F.max("_change").over(Window.partitionBy(*keys, "_range").orderBy("_at")),
        "_earlier",
    )
    aligned_points = (
        timeline.join(prior_boundaries, [*keys, "_range"], "left")
        .withColumn("_since", latest_boundary)
        .filter(isnull("_change"))
    )
    boundary_values = _search_blocks(boundaries, intervals, keys).withColumnRenamed(
        "_at", "_since"
    )
    return skew_join(
        aligned_points.select(*keys, "_at", "_since"),
        boundary_values,
        [*keys, "_since"],
    ).drop("_since")


def _search_blocks(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Look up each point's maximum value across the dyadic blocks that contain it, at most one per level."""
    blocks = (
        _split_into_dyadic_blocks(intervals)
        .groupBy(*keys, "level", "block")
        .agg(F.max("value").alias("value"))
    )
    levels = blocks.groupBy(*keys).agg(collect_set("level").alias("levels"))
    point_blocks = (
        skew_join(points, levels, keys)
        .select(*keys, "_at", explode("levels").alias("level"))
        .withColumn("block", expr("shiftright(_at, level)"))
    )
    matches = skew_join(point_blocks, blocks, [*keys, "level", "block"])
    return matches.groupBy(*keys, "_at").agg(F.max("value").alias("_found"))


def _split_into_dyadic_blocks(intervals: DataFrame) -> DataFrame:
    """Split each interval into the fewest blocks of length 2**level that start at a multiple of that length.

    At each level, the blocks inside an interval merge pairwise into blocks of the next level, except
    for an odd-indexed first block and an even-indexed last block.
    """
    first_block = expr(
        "shiftright(first, level) + int((first & ~shiftleft(-1L, level)) != 0)"
    )
    last_block = expr(
        "shiftright(last, level) - int((~last & ~shiftleft(-1L, level)) != 0)"
    )
    unpaired_blocks = array(
        when(first_block % 2 != 0, first_block), when(last_block % 2 == 0, last_block)
    )
    return (
        intervals.withColumn("level", explode(sequence(lit(0), lit(63))))
        .filter(first_block <= last_block)
        .withColumn("block", explode(unpaired_blocks))
        .filter(col("block").isNotNull())
    )
