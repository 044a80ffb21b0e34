"""Deduplicate on-time events and route late or incorrectly timestamped events to a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from vidlake.functions.tags import join_tags
from vidlake.operators.events import flatten_events, is_timely
from vidlake.schemas import EVENT, EVENT_FIELDS
from vidlake.sources.tables import AppendTable
from vidlake.streaming.journal import Journal
from vidlake.streaming.runner import for_each_batch, replay_log
from vidlake.workspace import new_scratch_path


def filter_timely_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return on-time events. Each is checked against its own arrival time, so its clock skew cannot affect others."""
    return arrivals.filter(is_timely())


def arrivals_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the output table of ``dedupe_events``. The ``is_timely=false`` partition is the side output."""
    return AppendTable(
        spark,
        path,
        f"{EVENT}, landed_at TIMESTAMP_NTZ, is_timely BOOLEAN",
        ["is_timely"],
    )


def dedupe_events(log: DataFrame, output: str) -> DataStreamWriter:
    """Append deduplicated on-time events, and all other arrivals as is, in a single commit.

    Duplicates are detected using a journal, stored in a hidden folder that table readers ignore.
    """
    table = arrivals_table(log.sparkSession, output)
    journal = Journal(
        log.sparkSession, f"{output}/_seen", f"{EVENT}, landed_at TIMESTAMP_NTZ"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduped = (
            journal.record(filter_timely_arrivals(batch), batch_id)[0]
            .drop("day")
            .withColumn("is_timely", lit(True))
        )
        table.append(
            deduped.unionByName(
                batch.filter(~is_timely()).withColumn("is_timely", lit(False))
            ),
            batch_id,
        )

    return for_each_batch(
        flatten_events(log, keep=["landed_at"]), output, process_batch
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the deduplicated on-time events."""
    output = new_scratch_path(spark, "arrivals")
    replay_log(spark, data_dir, lambda log: dedupe_events(log, output))
    deduped = arrivals_table(spark, output).read().filter("is_timely")
    return deduped.select(*EVENT_FIELDS).withColumn("tags", join_tags(col("tags")))
