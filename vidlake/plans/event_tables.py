"""Curated event tables: a cleaned copy of the log partitioned by date, and a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_distinct, xxhash64

from vidlake.functions.times import day_to_date, epoch_day, epoch_floor, to_utc
from vidlake.operators.dimensions import feed_precedence, with_user_version
from vidlake.operators.events import clean_events
from vidlake.operators.joins import skew_join, null_safe_anti_join
from vidlake.plans.warehouse import Warehouse, init_warehouse
from vidlake.schemas import ACTIVITY_LOG, EVENT
from vidlake.sources.dataset import read_log, read_table
from vidlake.sources.replay import arrival_batch
from vidlake.sources.tables import AppendTable, overwrite_table
from vidlake.workspace import (
    checkpoint_lookup_table,
    checkpoint_with_metrics,
    new_scratch_path,
)

REPLAY_INCREMENTS = 2


def daily_events(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of cleaned, deduplicated events, partitioned by UTC event date."""
    return AppendTable(
        spark, path, f"{EVENT}, event_date DATE", partition_by=["event_date"]
    )


def publish_increment(table: AppendTable, log: DataFrame) -> None:
    """Clean a log increment and append the events that are not already in the table.

    A redelivered event has the same date as its original, so only the increment's date partitions are read,
    and only partitions with new events get new files. Existing events are compared on all columns only if
    their hash occurs in the increment.
    """
    dated_events = clean_events(log).withColumn(
        "event_date", day_to_date(epoch_day(col("timestamp")))
    )
    events, metrics = checkpoint_with_metrics(
        dated_events, dates=collect_set("event_date")
    )
    row_hash = xxhash64(*events.columns).alias("hash")
    existing_events = table.read_partitions(metrics["dates"]).select("*", row_hash)
    hash_matches = skew_join(
        existing_events,
        checkpoint_lookup_table(events.select(row_hash)),
        ["hash"],
        "left_semi",
    )
    table.append(
        null_safe_anti_join(events, hash_matches).hint("rebalance", "event_date")
    )


def write_event_facts(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Rebuild ``fact_events`` by joining each cleaned event to the user version in effect at event time."""
    events = clean_events(log).select(
        "user_id", "video_id", "event", to_utc(col("timestamp")).alias("event_time")
    )
    facts = with_user_version(
        events, warehouse.users.read(), "user_id", "event_time"
    ).select(
        *events.columns,
        "version.user_key",
        col("version.effective_start").alias("user_start"),
        "version.country",
    )
    return overwrite_table(facts, f"{warehouse.root}/fact_events")


def run_publication(spark: SparkSession, log: str, table: str) -> DataFrame:
    """Merge an increment of the typed Parquet log into the daily events table."""
    events_table = daily_events(spark, table)
    publish_increment(events_table, spark.read.schema(ACTIVITY_LOG).parquet(log))
    return events_table.read()


def run_fact_build(spark: SparkSession, log: str, warehouse: str) -> DataFrame:
    """Rebuild a warehouse's event facts from the typed Parquet log and its user dimension."""
    return write_event_facts(
        Warehouse(spark, warehouse), spark.read.schema(ACTIVITY_LOG).parquet(log)
    )


def publish_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log in increments, then count the table's events, users and videos by day and type."""
    log = read_log(spark, data_dir)
    table = daily_events(spark, new_scratch_path(spark, "daily-events"))
    batch_expr = arrival_batch(log, epoch_floor(col("landed_at")), REPLAY_INCREMENTS)
    for batch_id in range(REPLAY_INCREMENTS):
        publish_increment(table, log.filter(batch_expr == batch_id))
    return (
        table.read()
        .groupBy("event_date", "event")
        .agg(
            count("*").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("video_id").alias("n_videos"),
        )
    )


def build_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the user dimension, then write and return the event facts."""
    warehouse = init_warehouse(spark, data_dir)
    warehouse.merge_users(
        read_table(spark, data_dir, "user_changes"), feed_precedence()
    )
    return write_event_facts(warehouse, read_log(spark, data_dir)).drop("user_key")
