"""Split an ordered corpus into contiguous shards of roughly equal byte size, using only the DataFrame API.

Rows are range-partitioned by sort key. Per-range totals determine each range's offset, and a cumulative
sum within the range gives each document's global position. Planning uses only keys and sizes, so the
full documents are shuffled just once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from vidlake.llm.rows import document_key, unnest_row, nest_row
from vidlake.workspace import (
    checkpointed,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

RECORD_OVERHEAD = 16
SAMPLES_PER_RANGE = 30


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order: Sequence[Column | str] = (),
    overhead: int = RECORD_OVERHEAD,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot``, its consecutive zero-based index in the shard.

    Rows are sorted by ``order``, then ``doc_id`` (nulls last), then text hash. A row's size is the UTF-8
    byte length of its text (0 if null) plus ``overhead``, and it is assigned to the shard containing its
    byte midpoint. Shard sizes deviate from the mean by at most the size of the largest row. Rows are never
    split, so a very long text or a small corpus can leave shards empty. Duplicate rows get distinct slots.
    Empty input produces empty output.
    """
    if n_shards < 1 or overhead < 1:
        raise ValueError("n_shards and overhead must be positive")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + overhead
    keyed = nest_row(docs, key=struct(*order, document_key()), size=size)
    sizes, metrics = checkpoint_with_metrics(
        keyed.drop("row"), n_rows=count("*"), n_bytes=F.sum("size")
    )
    sample = _sample_keys(sizes, metrics["n_rows"])
    if (
        not sample.groupBy("key")
        .count()
        .filter(col("count") > SAMPLES_PER_RANGE)
        .isEmpty()
    ):
        # A hot key has more rows than fit in one range. Append a unique id, and checkpoint to keep the ids stable.
        keyed = checkpointed(
            keyed.withColumn("key", struct("key", monotonically_increasing_id()))
        )
        sizes = keyed.drop("row")
        sample = _sample_keys(sizes, metrics["n_rows"])
    range_id, n_ranges = _build_range_partitioner(sample)
    offsets = _range_offsets(sizes.withColumn("range", range_id))

    def with_shard_positions(df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy("range")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        doubled_midpoint = 2 * (col("bytes_before") + F.sum("size").over(window)) - col(
            "size"
        )
        scaled = doubled_midpoint.cast("decimal(20,0)") * n_shards
        shard = call_function("div", scaled, lit(2 * (metrics["n_bytes"] or 1))).cast(
            "int"
        )
        return (
            df.withColumn("range", range_id)
            .repartitionById(n_ranges, "range")
            .join(offsets, "range")
            .withColumns(
                {
                    "shard": shard,
                    "row_no": col("rows_before") + row_number().over(window),
                }
            )
        )

    shard_starts = checkpoint_lookup_table(
        with_shard_positions(sizes)
        .groupBy("shard")
        .agg(F.min("row_no").alias("first_row_no"))
    )
    slot = col("row_no") - col("first_row_no")
    return unnest_row(
        with_shard_positions(keyed).join(shard_starts, "shard"),
        size=col("size"),
        shard=col("shard"),
        slot=slot,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new ``shard=<n>`` partition directories without another shuffle.

    Reading a directory's files in filename order returns its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sample_keys(sizes: DataFrame, n_rows: int) -> DataFrame:
    fraction = (
        SAMPLES_PER_RANGE * get_shuffle_partitions(sizes.sparkSession) / max(n_rows, 1)
    )
    return checkpointed(sizes.select("key").sample(min(fraction, 1.0), seed=0))


def _build_range_partitioner(sample: DataFrame) -> tuple[Column, int]:
    """Return an expression that maps ``key`` to its range id, and the number of ranges.

    Spark's range partitioner resamples its bounds for each job. These bounds are computed once, one per
    shuffle partition, and looked up by binary search, so they are consistent across passes and task retries.
    """
    n_partitions = get_shuffle_partitions(sample.sparkSession)
    min_keys = (
        sample.repartitionByRange(n_partitions, "key")
        .groupBy(spark_partition_id())
        .agg(F.min("key").alias("key"))
    )
    bounds_json = [row[0] for row in min_keys.select(to_json("key")).collect()]
    bounds = sort_array(
        from_json(
            lit(f"[{','.join(bounds_json)}]"), ArrayType(sample.schema["key"].dataType)
        )
    )
    n_ranges = max(len(bounds_json), 1)

    def advance_search(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= col("key"), index + step).otherwise(
            index
        )

    steps = [1 << power for power in reversed(range(n_ranges.bit_length()))]
    return aggregate(lit(steps), lit(0), advance_search), n_ranges


def _range_offsets(df: DataFrame) -> DataFrame:
    """Compute each range's byte and row offsets. The unpartitioned window only holds one row per range."""
    totals = df.groupBy("range").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    offsets = {
        f"{name}_before": F.sum(name).over(Window.orderBy("range")) - col(name)
        for name in ("bytes", "rows")
    }
    return checkpoint_lookup_table(totals.withColumns(offsets).drop("bytes", "rows"))
