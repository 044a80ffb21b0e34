"""Parquet tables updated through atomic, numbered commits.

A commit is written to a hidden staging directory, moved to ``commit=<n>``, and only then marked as complete in
``_commits``, so the move itself need not be atomic. Files are never overwritten or deleted. Like a streaming
checkpoint, a table supports only a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import first_per_key
from vidlake.sources.storage import Storage, base_name, escape_glob

COMMITS_PER_SNAPSHOT = 16
COMMITS_PER_MERGE = 24


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, using a plan that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``df`` and return the written rows.

    Spark's overwrite mode clears the directory before writing, so a failed run loses the old output
    and a mistyped path deletes unrelated data. Here, previous commits are archived under ``_replaced``
    after the new rows are staged and just before they are published. Readers never see both versions at once.
    """
    table = AppendTable(df.sparkSession, path, df.schema.toDDL(), partition_by)
    table.replace(df)
    return table.read()


def obsolete_folders(spark: SparkSession, table: str) -> list[str]:
    """List a table's obsolete directories: replaced outputs, staging data and compacted commits.

    They are safe to delete when no job is using the table. Deletion is left to the data owner.
    """
    storage = Storage(spark)
    snapshots, changes = (
        AppendTable(spark, f"{table}/{subdir}", "commit BIGINT")
        for subdir in ("snapshots", "changes")
    )
    tiers = list(_iter_tiers(AppendTable(spark, table, "commit BIGINT")))
    subtables = [*(tier for tier, _ in tiers), snapshots, changes]
    obsolete_paths = [
        f"{subtable.path}/{name}"
        for subtable in subtables
        for name in ("_drafts", "_replaced")
    ]
    for tier, first_uncompacted in tiers:
        obsolete_paths += [
            f"{tier.path}/commit={commit}"
            for commit in tier.commits()
            if 0 <= commit < first_uncompacted
        ]
    for latest_snapshot in snapshots.commits()[-1:]:
        obsolete_paths += [
            f"{snapshots.path}/commit={commit}"
            for commit in snapshots.commits()
            if commit < latest_snapshot
        ]
        obsolete_paths += [
            f"{changes.path}/commit={commit}"
            for commit in changes.commits()
            if commit <= latest_snapshot
        ]
    return [path for path in obsolete_paths if storage.exists(path)]


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self._storage = Storage(spark)

    def commits(self) -> list[int]:
        """Return the ids of completed commits in ascending order."""
        return sorted(
            int(base_name(marker))
            for marker in self._storage.glob(f"{escape_glob(self.path)}/_commits/*")
        )

    def append(self, df: DataFrame, commit: int | None = None) -> None:
        """Append rows as the next commit, or as the given commit unless it already exists.

        Streaming queries pass their batch id as ``commit`` to make batch retries idempotent.
        """
        if commit is None:
            commit = max(self.commits(), default=-1) + 1
        if self._storage.exists(self._marker(commit)):
            # Consume the batch anyway: a stateful stream only commits state for batches that are consumed.
            df.write.format("noop").mode("append").save()
            return
        staging_dir = self._draft(df)
        self._set_aside(commit, "_drafts")
        self._publish(staging_dir, commit)

    def replace(self, df: DataFrame) -> None:
        """Replace all existing commits with a single commit containing ``df``."""
        staging_dir = self._draft(df)
        previous_commits = [
            _parse_commit_id(path)
            for path in self._storage.glob(f"{escape_glob(self.path)}/commit=*")
        ]
        for commit in previous_commits:
            self._set_aside(commit, "_replaced")
        self._publish(staging_dir, max(previous_commits, default=-1) + 1)

    def read(self) -> DataFrame:
        """Return the rows committed so far. Later commits do not affect the result."""
        return self.read_commits(self.commits()).drop("commit")

    def read_commits(self, commits: Sequence[int]) -> DataFrame:
        """Return the rows of the given commits, including the ``commit`` column."""
        return self._read_folders(
            [f"{self.path}/commit={commit}" for commit in commits]
        )

    def read_partitions(
        self,
        partition_values: Collection[object],
        before: int | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Read rows with the given numbers or dates in the first partition column, pruning all other partitions.

        Only commits in ``[since, before)`` are read. Only the table's writer should call this: it maintains a
        partition-to-commit index under ``_partitions``, so that each commit directory is listed only once.
        """
        commits = {
            commit
            for commit in self.commits()
            if since <= commit and (before is None or commit < before)
        }
        self._note_partitions(commits)
        pattern = f"{escape_glob(self.path)}/_partitions/{self.partition_by[0]}={{{','.join(map(str, partition_values))}}}/*"
        index_entries = (
            [marker.split("/")[-2:] for marker in self._storage.glob(pattern)]
            if partition_values
            else []
        )
        paths = [
            f"{self.path}/commit={commit}/{partition}"
            for partition, commit in index_entries
            if int(commit) in commits
        ]
        return self._read_folders(paths).drop("commit")

    def _note_partitions(self, commits: set[int]) -> None:
        """Index each unindexed commit by writing an empty marker per partition, followed by its ``noted`` marker."""
        indexed_commits = {
            int(base_name(marker))
            for marker in self._storage.glob(
                f"{escape_glob(self.path)}/_partitions/noted/*"
            )
        }
        for commit in commits - indexed_commits:
            partitions = map(
                base_name,
                self._storage.glob(f"{escape_glob(self.path)}/commit={commit}/*"),
            )
            for name in [*partitions, "noted"]:
                if not self._storage.exists(
                    marker := f"{self.path}/_partitions/{name}/{commit}"
                ):
                    self._storage.touch(marker)

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, commit BIGINT"
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(escape_glob, paths)).select(*self.columns, "commit")

    def _draft(self, df: DataFrame) -> str:
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        df.select(self.columns).write.parquet(
            staging_dir, partitionBy=self.partition_by
        )
        return staging_dir

    def _publish(self, staging_dir: str, commit: int) -> None:
        self._storage.move(staging_dir, f"{self.path}/commit={commit}")
        self._storage.touch(self._marker(commit))

    def _set_aside(self, commit: int, archive_subdir: str) -> None:
        """Archive a commit's marker and data directory, if they exist. The marker is moved first."""
        archive_path = f"{self.path}/{archive_subdir}/{uuid.uuid4().hex}"
        for path in (self._marker(commit), f"{self.path}/commit={commit}"):
            if self._storage.exists(path):
                self._storage.move(path, f"{archive_path}/{base_name(path)}")

    def _marker(self, commit: int) -> str:
        return f"{self.path}/_commits/{commit}"


class TieredTable:
    """A streaming query's state table, supporting per-batch appends and partition lookups.

    Commits in each tier are periodically compacted into one commit in the next tier. The number of directories
    read per lookup and the write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        self._lowest = AppendTable(spark, path, schema, [partition_by])
        self._order = [partition_by, *sort_by]
        self.columns = self._lowest.columns

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Only earlier batches are compacted, since this one may be retried."""
        self._lowest.append(df, batch_id)
        for tier, first_uncompacted in _iter_tiers(self._lowest):
            uncompacted_commits = [
                commit
                for commit in tier.commits()
                if first_uncompacted <= commit < batch_id
            ]
            if len(uncompacted_commits) < COMMITS_PER_MERGE:
                break
            compacted_df = (
                tier.read_commits(uncompacted_commits)
                .hint("rebalance", self._order[0])
                .sortWithinPartitions(self._order)
            )
            _next_tier(tier).append(compacted_df, uncompacted_commits[-1])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of the most recently appended batch, identified by ``batch_id``."""
        return self._lowest.read_commits([batch_id]).drop("commit")

    def read_partitions(
        self, partition_values: Collection[object], before: int | None = None
    ) -> DataFrame:
        """Read the given partitions across all tiers. Pass the current batch id as ``before`` to exclude it."""
        tier_dfs = [
            tier.read_partitions(partition_values, before, first_uncompacted)
            for tier, first_uncompacted in _iter_tiers(self._lowest)
        ]
        return reduce(DataFrame.union, tier_dfs)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    A commit writes only the changed rows, so its cost scales with the batch size rather than the table size.
    Reads merge recent changes with the latest snapshot, and changes are periodically compacted into a new
    snapshot. Its files are sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.path = path
        self.keys = list(keys)
        self._sort_by = list(sort_by or keys)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, is_deleted BOOLEAN"
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot. This is a no-op if the table already has a commit."""
        if not self._snapshots.commits() and not self._changes.commits():
            self._snapshots.append(df, commit=-1)

    def upsert(
        self,
        df: DataFrame,
        commit: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Upsert rows by key, deleting the keys of rows that match ``delete_when``."""
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        self._changes.append(df.withColumn("is_deleted", is_deleted), commit)
        if len(self._live_commits()[1]) >= COMMITS_PER_SNAPSHOT:
            self.compact()

    def compact(self) -> None:
        """Compact recent changes into a new snapshot."""
        _, change_commits = self._live_commits()
        if change_commits:
            self._snapshots.append(
                self.read().sortWithinPartitions(self._sort_by), change_commits[-1]
            )

    def read(self) -> DataFrame:
        """Return the current rows. Later commits do not affect the result."""
        snapshot_commits, change_commits = self._live_commits()
        snapshot_df = self._snapshots.read_commits(snapshot_commits).drop("commit")
        if not change_commits:
            return snapshot_df
        latest_changes_df = self._changes.read_commits(change_commits)
        if len(change_commits) > 1:
            latest_changes_df = first_per_key(
                latest_changes_df, self.keys, [desc("commit")]
            )
        upserts_df = latest_changes_df.filter(~col("is_deleted")).select(
            snapshot_df.columns
        )
        changed_keys_df = self._changes.read_commits(change_commits).select(self.keys)
        return upserts_df.unionByName(
            snapshot_df.join(changed_keys_df, self.keys, "left_anti")
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which must have distinct rows and only key columns.

        Each file is scanned once, and only the matching rows are deduplicated to find their latest versions.
        """
        snapshot_commits, change_commits = self._live_commits()
        snapshot_df = self._snapshots.read_commits(snapshot_commits).withColumn(
            "is_deleted", lit(False)
        )
        matched_df = skew_join(
            snapshot_df.unionByName(self._changes.read_commits(change_commits)),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        if change_commits:
            matched_df = first_per_key(matched_df, self.keys, [desc("commit")])
        return matched_df.filter(~col("is_deleted")).select(self._snapshots.columns)

    def _live_commits(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot commit, if any, and the change commits after it."""
        snapshot_commits = self._snapshots.commits()[-1:]
        return snapshot_commits, [
            commit
            for commit in self._changes.commits()
            if not snapshot_commits or commit > snapshot_commits[0]
        ]


def _iter_tiers(tier: AppendTable) -> Iterator[tuple[AppendTable, int]]:
    """Yield this tier and all higher tiers, each with the id at which its uncompacted commits start."""
    next_tier = _next_tier(tier)
    yield tier, max(next_tier.commits(), default=-1) + 1
    if next_tier.commits():
        yield from _iter_tiers(next_tier)


def _next_tier(tier: AppendTable) -> AppendTable:
    return AppendTable(
        tier.spark, f"{tier.path}/_merged", tier.schema, tier.partition_by
    )


def _parse_commit_id(path: str) -> int:
    return int(path.rpartition("/commit=")[2].partition("/")[0])
