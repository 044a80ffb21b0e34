"""Helpers for configuring and running streaming jobs.

A job is a function that returns a ``DataStreamWriter`` with its checkpoint location under its output
path, so the two always stay together. The caller decides when to start it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vidlake.functions.times import epoch_floor
from vidlake.session import ROCKSDB_SETTINGS, settings
from vidlake.sources.dataset import read_log
from vidlake.sources.replay import RecordedStream
from vidlake.sources.tables import KeyedTable

Job = Callable[[DataFrame], DataStreamWriter]

REPLAY_BATCHES = 3
BYTES_PER_STATE_PARTITION = 16 * 2**20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def for_each_batch(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its id. It must be idempotent, as batches can be retried."""
    return stream.writeStream.option(
        "checkpointLocation", f"{output}/_checkpoint"
    ).foreachBatch(process_batch)


def upsert_into(
    table: KeyedTable, aggregates: DataFrame, delete_when: Column | None = None
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table, writing only the groups that each batch changed."""
    writer = for_each_batch(
        aggregates,
        table.path,
        lambda batch, batch_id: table.upsert(batch, batch_id, delete_when),
    )
    return writer.outputMode("update")


def start(job: DataStreamWriter) -> StreamingQuery:
    """Start a job with the RocksDB state store, unless the session already configures a state store."""
    spark = job._spark
    with settings(
        spark,
        {
            key: value
            for key, value in ROCKSDB_SETTINGS.items()
            if spark.conf.get(key, None) is None
        },
    ):
        return job.start()


def run_available_now(job: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    start(job.trigger(availableNow=True)).awaitTermination()


def process_deliveries(query: StreamingQuery, deliveries: Iterable[int]) -> None:
    """Feed recorded deliveries to a running query, wait for each to be processed, then stop the query."""
    try:
        for _ in deliveries:
            query.processAllAvailable()
    finally:
        query.stop()


def replay_rows(rows: DataFrame, arrival_order: Column, job: Job) -> None:
    """Replay a table through a job in a few micro-batches, in ascending ``arrival_order``.

    A stream saves state for every shuffle partition in every batch and never coalesces small partitions. A
    replay's size is known, so the partition count is capped based on data size and default parallelism.
    """
    spark = rows.sparkSession
    recorded = RecordedStream(rows, arrival_order, REPLAY_BATCHES)
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        recorded.n_bytes // BYTES_PER_STATE_PARTITION,
    )
    with settings(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(
                min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
            )
        },
    ):
        query = start(job(recorded.stream))
    process_deliveries(query, recorded.deliveries())


def replay_log(spark: SparkSession, data_dir: str, job: Job) -> None:
    """Replay the activity log through a job in arrival order."""
    replay_rows(read_log(spark, data_dir), epoch_floor(col("landed_at")), job)
