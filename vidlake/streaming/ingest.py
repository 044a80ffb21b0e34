"""Streaming jobs that ingest files from a landing folder.

Spark's file source skips paths it has already read, so every delivery needs a unique path: a new
file name, or a new folder matched by ``pattern``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, element_at, size, split
from pyspark.sql.streaming import DataStreamWriter

from vidlake.functions.numbers import parse_whole_number
from vidlake.functions.rules import event_record_rules, video_rules
from vidlake.operators.dimensions import file_precedence
from vidlake.operators.validation import filter_rejected_rows, filter_valid_rows
from vidlake.plans.staging import in_standard_types, landing_layouts, parse_lines
from vidlake.plans.warehouse import Warehouse, init_warehouse
from vidlake.schemas import EVENT, VIDEO, VIDEO_FIELDS
from vidlake.sources.csv_files import field_text, split_records
from vidlake.sources.json_files import event_records
from vidlake.sources.lines import (
    delivery_path,
    file_name,
    number_lines,
    stream_lines,
    drop_header_lines,
)
from vidlake.sources.replay import RecordedLoads
from vidlake.sources.storage import Storage, escape_glob
from vidlake.sources.tables import AppendTable
from vidlake.streaming.runner import (
    for_each_batch,
    run_available_now,
    process_deliveries,
)
from vidlake.workspace import checkpoint_with_metrics, new_scratch_path

# Split a backlog into micro-batches of about this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 64 << 30


def validate_video_lines(lines: DataFrame) -> DataFrame:
    """Return the video records that pass the basic validation rules, with ``id`` and ``private`` as integers."""
    records = split_records(drop_header_lines(lines)).filter(
        size("fields") == len(VIDEO_FIELDS)
    )
    videos = records.select(
        [field_text(position).alias(name) for position, name in enumerate(VIDEO_FIELDS)]
    )
    integer_columns = {
        name: parse_whole_number(col(name)) for name in ("id", "private")
    }
    return filter_valid_rows(videos, video_rules("basic")).withColumns(integer_columns)


def watch_videos(
    spark: SparkSession, landing: str, output: str, pattern: str = "*.csv"
) -> DataStreamWriter:
    """Validate each new video file once and append its valid rows to ``output``."""
    table = AppendTable(spark, output, VIDEO)
    lines = stream_lines(spark, f"{escape_glob(landing)}/{pattern}", MAX_BATCH_BYTES)
    return for_each_batch(
        lines,
        output,
        lambda batch, batch_id: table.append(validate_video_lines(batch), batch_id),
    )


def event_output_tables(
    spark: SparkSession, output: str
) -> tuple[AppendTable, AppendTable]:
    """Open the output tables of ``watch_events``: valid events and quarantined records."""
    return (
        AppendTable(spark, f"{output}/events", f"file_name STRING, {EVENT}"),
        AppendTable(
            spark,
            f"{output}/quarantine",
            "file_name STRING, failed_rules STRING, text STRING",
        ),
    )


def watch_events(
    spark: SparkSession,
    landing: str,
    output: str,
    archive: str,
    pattern: str = "*.jsonl",
) -> DataStreamWriter:
    """Split each new event file into valid and rejected records, then archive the file.

    Spark's built-in archiving lags by one batch, so files are moved here after both tables commit.
    If the batch is retried after some files have moved, its writes are already committed. Empty
    files produce no rows, so they are found by listing the landing folder.
    """
    valid_table, quarantine_table = event_output_tables(spark, output)
    storage = Storage(spark)
    rules = event_record_rules()
    source_glob = f"{escape_glob(landing)}/{pattern}"
    depth = len(pattern.split("/"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = event_records(
            batch.select(file_name().alias("file_name"), "line")
        ).persist()
        try:
            valid_table.append(filter_valid_rows(records, rules), batch_id)
            quarantine_table.append(filter_rejected_rows(records, rules), batch_id)
        finally:
            records.unpersist()
        uris = (
            batch.select("path").distinct().select(delivery_path()).distinct().collect()
        )
        paths = [
            *(unquote(uri) for (uri,) in uris),
            *storage.glob(source_glob, only_empty_files=True),
        ]
        storage.move_all(
            {path: "/".join([archive, *path.split("/")[-depth:]]) for path in paths}
        )

    return for_each_batch(
        stream_lines(spark, source_glob, MAX_BATCH_BYTES), output, process_batch
    )


def malformed_lines_table(spark: SparkSession, warehouse: str) -> AppendTable:
    """Open the table of lines that ``watch_loads`` could not parse."""
    schema = "load STRING, entity STRING, file_name STRING, line_no BIGINT, line STRING"
    return AppendTable(spark, f"{warehouse}/malformed", schema)


def watch_loads(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    undated: bool = False,
    schemas: str | None = None,
) -> DataStreamWriter:
    """Apply the user and video files of each new load to the warehouse dimension tables.

    A load is a ``<landing>/<load>`` folder containing ``users`` and ``videos``, and must be moved in
    atomically. Pending loads are applied sequentially, ordered by number or else by name, so the
    result does not depend on how often the job runs. Malformed lines go to ``<warehouse>/malformed``.

    If ``undated`` is set, user rows use the file modification time. ``schemas`` is a folder of custom layouts.
    """
    dimensions = Warehouse(spark, warehouse)
    malformed_table = malformed_lines_table(spark, warehouse)
    layouts = landing_layouts(spark, schemas, undated)
    segments = split(delivery_path(), "/")
    path_columns = {
        "load": element_at(segments, -3),
        "entity": element_at(segments, -2),
    }

    def parse_entity(lines: DataFrame, entity: str) -> DataFrame:
        rows = parse_lines(
            lines.filter(col("entity") == entity), entity, layouts[entity]
        )
        return in_standard_types(
            rows.withColumn("timestamp", col("modified")) if undated else rows, entity
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines, metrics = checkpoint_with_metrics(
            number_lines(batch).withColumns(path_columns).drop("path"),
            loads=collect_set("load"),
        )
        users = parse_entity(lines, "users")
        videos = parse_entity(lines, "videos")
        bad_users, bad_videos = (
            rows.filter("is_malformed").select(malformed_table.columns)
            for rows in (users, videos)
        )
        malformed_table.append(bad_users.union(bad_videos), batch_id)
        for load in sorted(metrics["loads"], key=_load_sort_key):
            is_staged = (col("load") == load) & ~col("is_malformed")
            dimensions.apply_load(
                users.filter(is_staged), videos.filter(is_staged), file_precedence()
            )

    return for_each_batch(
        stream_lines(spark, f"{escape_glob(landing)}/*/{{users,videos}}/*.csv"),
        warehouse,
        process_batch,
    )


def validate_videos_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded video files one load at a time and return the valid rows written."""
    recorded = RecordedLoads(spark, data_dir, "videos")
    output = new_scratch_path(spark, "valid-videos")
    process_deliveries(
        watch_videos(spark, recorded.landing, output, "*/videos/*.csv").start(),
        recorded.deliveries(),
    )
    return AppendTable(spark, output, VIDEO).read()


def ingest_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded event files one load at a time and count valid and rejected records per file."""
    recorded = RecordedLoads(spark, data_dir, "events")
    output = new_scratch_path(spark, "ingested")
    job = watch_events(
        spark, recorded.landing, output, f"{output}/archive", "*/events/*.jsonl"
    )
    process_deliveries(job.start(), recorded.deliveries())
    valid_table, quarantine_table = event_output_tables(spark, output)
    is_valid = col("failed_rules").isNull()
    return (
        valid_table.read()
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(is_valid).alias("valid_records"),
            count_if(~is_valid).alias("rejected_records"),
        )
    )


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load after each recorded delivery, and return the final user dimension."""
    recorded = RecordedLoads(spark, data_dir, "users", "videos")
    warehouse = init_warehouse(spark, data_dir)
    for _ in recorded.deliveries():
        run_available_now(watch_loads(spark, recorded.landing, warehouse.root))
    return warehouse.users.read()


def _load_sort_key(load: str) -> tuple[int, str]:
    return (int(load) if load.removeprefix("-").isdecimal() else 0), load
