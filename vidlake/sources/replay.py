"""Replay recorded input by reconstructing the original files and streams from the raw tables.

Used to reprocess historical data through the file and streaming jobs, for a backfill or after a
rule change. Only the storage layout changes; row contents are never modified.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lag, lit, pmod, repeat

from vidlake.sources.csv_files import write_csv
from vidlake.sources.dataset import read_table
from vidlake.sources.layout import FILE_PATTERNS
from vidlake.sources.lines import create_file_stream_reader
from vidlake.sources.storage import Storage
from vidlake.workspace import map_concurrently, new_scratch_path

LINES_PER_CHUNK = 1_000_000

_LINE_TABLES = {"users": "user_lines", "videos": "video_lines", "events": "event_lines"}


def restore_files(
    lines_df: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Rebuild source files from recorded lines under ``output_dir/load_no=<n>``.

    Files are written in chunks, so a large file is distributed across tasks. Lines missing from the
    recording are filled with blank lines to preserve the original line numbers.
    """
    partition_cols = ["load_no", "file_name", "from_line"]
    line_no = col("line_no")
    prev_line_no = lag(line_no).over(
        Window.partitionBy(partition_cols).orderBy(line_no)
    )
    n_missing_lines = line_no - coalesce(prev_line_no + 1, "from_line")
    (
        lines_df.withColumn("from_line", line_no - pmod(line_no - 1, lines_per_piece))
        .withColumn(
            "line", concat(repeat(lit("\n"), n_missing_lines.cast("int")), "line")
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
        .write.partitionBy(partition_cols)
        .text(output_dir)
    )


def restore_recorded_files(
    spark: SparkSession, data_dir: str, entity: str
) -> list[str]:
    """Restore an entity's recorded files and return the paths of completed uploads across all loads."""
    replay_dir = new_scratch_path(spark, "replay")
    restore_files(read_table(spark, data_dir, _LINE_TABLES[entity]), replay_dir)
    return Storage(spark).glob(f"{replay_dir}/load_no=*/{FILE_PATTERNS[entity]}")


class RecordedLoads:
    """Replays the recorded files of the given entities (``users``, ``videos``, ``events``) into a landing zone."""

    def __init__(self, spark: SparkSession, data_dir: str, *entities: str):
        self._storage = Storage(spark)
        self._folder = new_scratch_path(spark, "replay")
        self._entities = entities
        self.landing = f"{self._folder}/landing"
        lines_by_entity = {
            entity: read_table(spark, data_dir, _LINE_TABLES[entity])
            for entity in entities
        }
        map_concurrently(
            spark,
            lambda entity: restore_files(
                lines_by_entity[entity], self._waiting(entity)
            ),
            entities,
        )

    def deliveries(self) -> Iterator[int]:
        """Move each load to ``landing/<load_no>/<entity>`` in order, yielding its load number.

        All files of a load become visible at the same time.
        """
        for load_no in _list_partition_numbers(
            self._storage, f"{self._waiting('*')}/load_no=*"
        ):
            staging_dir = f"{self._folder}/packed/{load_no}"
            for entity in self._entities:
                for source_dir in self._storage.glob(
                    f"{self._waiting(entity)}/load_no={load_no}"
                ):
                    self._storage.move(source_dir, f"{staging_dir}/{entity}")
            self._storage.move(staging_dir, f"{self.landing}/{load_no}")
            yield load_no

    def _waiting(self, entity: str) -> str:
        return f"{self._folder}/waiting/{entity}"


class RecordedStream:
    """Replays a DataFrame as a stream, split into batches in ascending order of the numeric ``arrival`` column."""

    def __init__(self, df: DataFrame, arrival: Column, n_batches: int):
        spark = df.sparkSession
        self._storage = Storage(spark)
        self._folder = new_scratch_path(spark, "replay")
        batched_df = df.withColumn("batch", arrival_batch(df, arrival, n_batches))
        batched_df.write.partitionBy("batch").parquet(f"{self._folder}/waiting")
        self.n_bytes = self._storage.size(f"{self._folder}/waiting")
        self.stream = (
            create_file_stream_reader(spark)
            .schema(df.schema)
            .parquet(f"{self._folder}/landing/*")
        )

    def deliveries(self) -> Iterator[int]:
        """Publish each batch to ``stream`` in order, yielding its batch number."""
        for batch_no in _list_partition_numbers(
            self._storage, f"{self._folder}/waiting/batch=*"
        ):
            self._storage.move(
                f"{self._folder}/waiting/batch={batch_no}",
                f"{self._folder}/landing/{batch_no}",
            )
            yield batch_no


def arrival_batch(df: DataFrame, arrival: Column, n_batches: int) -> Column:
    """Return a 0-based batch number by bucketing ``arrival`` into ``n_batches`` equal-width ranges."""
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return lit(0)
    return floor(
        (arrival.cast("bigint") - min_arrival)
        * n_batches
        / (max_arrival - min_arrival + 1)
    )


def list_load_numbers(*dfs: DataFrame) -> list[int]:
    """Collect the distinct ``load_no`` values of staged tables in ascending order. Assumes low cardinality."""
    return sorted(
        {row.load_no for df in dfs for row in df.select("load_no").distinct().collect()}
    )


def export_user_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the user snapshot and the update file as CSV, and return both paths."""
    replay_dir = new_scratch_path(spark, "replay")
    table_names = ["site_users", "user_updates"]
    map_concurrently(
        spark,
        lambda name: write_csv(
            read_table(spark, data_dir, name), f"{replay_dir}/{name}"
        ),
        table_names,
    )
    return [f"{replay_dir}/{name}" for name in table_names]


def _list_partition_numbers(storage: Storage, pattern: str) -> list[int]:
    return sorted({int(path.rpartition("=")[2]) for path in storage.glob(pattern)})
