"""Jobs that validate events and quarantine rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vidlake.functions.rules import event_record_rules
from vidlake.functions.tags import join_tags
from vidlake.operators.events import flatten_events
from vidlake.operators.validation import filter_rejected_rows, filter_valid_rows
from vidlake.schemas import ACTIVITY_LOG, EVENT_FIELDS, EVENT_TYPES
from vidlake.sources.dataset import table_path
from vidlake.sources.json_files import event_records
from vidlake.sources.lines import Files, number_lines, read_lines
from vidlake.sources.replay import restore_recorded_files
from vidlake.sources.tables import overwrite_table
from vidlake.workspace import new_scratch_path


def read_valid_events(spark: SparkSession, files: Files) -> DataFrame:
    """Read JSON Lines files and return the events with integer ids, an integer timestamp and a known type."""
    records = event_records(read_lines(spark, files).select("line"))
    return filter_valid_rows(records, event_record_rules()).select(*EVENT_FIELDS)


def run_event_validation(spark: SparkSession, files: Files, output: str) -> DataFrame:
    """Overwrite ``output`` with the valid events from the JSON Lines files that match a pattern."""
    return overwrite_table(read_valid_events(spark, files), output)


def run_type_validation(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Overwrite ``output`` with the events of a known type from a typed Parquet log."""
    return overwrite_table(
        flatten_events(spark.read.schema(ACTIVITY_LOG).parquet(log), EVENT_TYPES),
        output,
    )


def run_event_quarantine(
    spark: SparkSession, files: Files, quarantine: str
) -> DataFrame:
    """Quarantine invalid JSON Lines records with their source location, raw text and failed rules."""
    records = event_records(number_lines(read_lines(spark, files)))
    rejected = filter_rejected_rows(records, event_record_rules())
    return overwrite_table(
        rejected.select("file_name", "line_no", "child_no", "failed_rules", "text"),
        quarantine,
    )


def validate_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded event files and return the events that were written."""
    files = restore_recorded_files(spark, data_dir, "events")
    valid_events = run_event_validation(
        spark, files, new_scratch_path(spark, "valid-events")
    )
    return valid_events.withColumn("tags", join_tags(col("tags")))


def validate_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the activity log to known event types and return the events that were written."""
    valid_events = run_type_validation(
        spark,
        table_path(data_dir, "activity_log"),
        new_scratch_path(spark, "valid-events"),
    )
    return valid_events.withColumn("tags", join_tags(col("tags")))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records from the recorded event files and return their locations and failed rules."""
    files = restore_recorded_files(spark, data_dir, "events")
    return run_event_quarantine(
        spark, files, new_scratch_path(spark, "quarantine")
    ).drop("text")
