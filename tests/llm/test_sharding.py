"""Tests for shard boundaries, ordering, output files and skewed document IDs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, expr, lit, repeat, reverse

from tests.llm import brute_force
from tests.llm.corpus import documents, partition_sizes
from tests.support import row_multiset, final_plan
from vidlake.llm.sharding import assign_shards, write_shards


def make_documents(spark, n_rows, doc_id="id"):
    text = concat(
        col("id").cast("string"), repeat(lit("é"), (col("id") % 97).cast("int"))
    )
    return spark.range(n_rows, numPartitions=5).select(
        expr(doc_id).alias("doc_id"), text.alias("text")
    )


def test_assigns_shard_by_document_midpoint(spark):
    docs_df = documents(
        spark, [(3, "x" * 99), (1, None), (None, "é"), (2, "abc"), (2, "abc")]
    )
    assert row_multiset(
        assign_shards(docs_df, 4, overhead=1).drop("text")
    ) == row_multiset(
        [(1, 1, 0, 0), (2, 4, 0, 1), (2, 4, 0, 2), (3, 100, 2, 0), (None, 3, 3, 0)]
    )


def test_shards_follow_custom_sort_order(spark):
    rows = assign_shards(
        make_documents(spark, 3000), 7, order=[reverse("text")]
    ).collect()
    rows.sort(key=lambda row: row.text[::-1])
    assert [(row.shard, row.slot) for row in rows] == list(
        brute_force.shard_assignments([row.size for row in rows], 7)
    )


def test_shuffles_once_without_python_udfs_and_splits_skewed_id(spark):
    sharded_df = assign_shards(
        make_documents(spark, 8000, doc_id="if(id % 2 = 0, null, id)"), 3
    )
    plan = final_plan(sharded_df)
    assert len(re.findall(r"\bExchange ", plan)) == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )
    assert max(partition_sizes(sharded_df)) < 2000


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=2).selectExpr(
        "7L AS doc_id", "'again' AS text"
    )
    sharded_df = assign_shards(make_documents(spark, 4000).union(duplicates_df), 5)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [(row.shard, row.slot) for row in rows] == list(
        brute_force.shard_assignments([row.size for row in rows], 5)
    )
    assert len(rows) == 8000 and max(partition_sizes(sharded_df)) < 2000


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, 2000), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards").glob("shard=*/part-*"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(2000))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), 0)
