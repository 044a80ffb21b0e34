"""A persistent journal of distinct events, used to deduplicate across micro-batches.

A state store needs a read and a write per event. The journal deduplicates a whole batch in one
shuffle, and reads only the day partitions present in that batch.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from vidlake.functions.times import DAY, YEAR_2100, epoch_day
from vidlake.operators.joins import spread
from vidlake.schemas import EVENT
from vidlake.sources.tables import TieredTable

MAX_BROADCAST_HASHES = 1_000_000
EVENTS_PER_FILE = 250_000


def journal_day(epoch: Column) -> Column:
    """Return a timestamp's day partition. Null and pre-1970 values share one partition, post-2099 values another."""
    return least(greatest(epoch_day(epoch), lit(-1)), lit(YEAR_2100 // DAY))


def include_adjacent_days(days: Collection[int]) -> set[int]:
    """Return the given days plus the day before and after each."""
    return {day + offset for day in days for offset in (-1, 0, 1)}


class Journal:
    """The distinct events streamed so far, partitioned by the ``day`` of their ``timestamp``.

    The deduplication key is every column of ``schema`` except ``landed_at``, compared with null-safe equality.
    """

    def __init__(self, spark: SparkSession, output: str, schema: str = EVENT):
        self._table = TieredTable(
            spark, f"{output}/journal", f"{schema}, day BIGINT", "day"
        )
        self._fields = [
            name for name in self._table.columns if name not in ("landed_at", "day")
        ]

    def record(
        self, events: DataFrame, batch_id: int, preloaded: DataFrame | None = None
    ) -> tuple[DataFrame, set[int]]:
        """Append a batch's previously unseen events. Return them, along with the batch's days and adjacent days.

        Records already read from earlier batches can be passed as ``preloaded`` to avoid scanning the
        journal. They must include every record that has a duplicate in this batch.
        """
        with_day = events.withColumn("day", journal_day(col("timestamp"))).select(
            self._table.columns
        )
        day_counts = dict(with_day.groupBy("day").count().collect())
        self._table.append(
            self._first_arrivals(with_day, day_counts, batch_id, preloaded), batch_id
        )
        return self._table.read_batch(batch_id), include_adjacent_days(day_counts)

    def on_days(self, days: Collection[int], before: int | None = None) -> DataFrame:
        """Read the given day partitions. Pass the current batch id as ``before`` to exclude that batch."""
        return self._table.read_partitions(days, before)

    def _first_arrivals(
        self,
        events: DataFrame,
        day_counts: dict[int, int],
        batch_id: int,
        preloaded: DataFrame | None,
    ) -> DataFrame:
        """Drop duplicates. For days with only a few late events, prefilter the history by hash before shuffling."""
        days = sorted(day_counts, key=day_counts.get)
        event_hash = xxhash64(*self._fields)
        n_sparse_days = sum(
            total <= MAX_BROADCAST_HASHES
            for total in accumulate(map(day_counts.get, days))
        )
        sparse_history, dense_history = (
            (
                self.on_days(day_group, batch_id)
                if preloaded is None
                else preloaded.filter(col("day").isin(day_group))
            )
            for day_group in (days[:n_sparse_days], days[n_sparse_days:])
        )
        is_sparse_day = col("day").isin(days[:n_sparse_days])
        batch_hashes = broadcast(
            events.filter(is_sparse_day).select(event_hash.alias("digest"))
        )
        history = sparse_history.join(
            batch_hashes, event_hash == col("digest"), "left_semi"
        ).union(dense_history)

        n_files = when(is_sparse_day, 1).otherwise(
            math.ceil(max(day_counts.values(), default=1) / EVENTS_PER_FILE)
        )
        combined = events.withColumn("is_new", lit(True)).union(
            history.withColumn("is_new", lit(False))
        )
        min_landed_at = [
            F.min(name).alias(name) for name in events.columns if name == "landed_at"
        ]
        return (
            spread(
                combined.withColumn("file", pmod(event_hash, n_files)), ["day", "file"]
            )
            .groupBy("day", "file", *self._fields)
            .agg(bool_and("is_new").alias("is_new"), *min_landed_at)
            .filter("is_new")
        )
