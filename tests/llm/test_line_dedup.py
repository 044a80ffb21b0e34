"""Tests for line deduplication: keys, bitmaps and skew from lines shared by nearly every document."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, spark_partition_id

from tests.llm.corpus import documents
from tests.support import row_multiset, final_plan
from vidlake.llm.line_dedup import apply_keep_bitmaps, dedup_lines, build_keep_bitmaps


def test_keeps_duplicate_line_only_in_first_document(spark):
    docs = [
        (2, "own line of two\n\t A SHARED line\r\nshort\nÉtude in minor"),
        (1, "a shared line\nshort\na shared line\nétude in minor"),
        (1, "a shared line"),
        (3, "a shared line"),
        (None, "own line of two\nline without id"),
        (4, None),
    ]
    assert row_multiset(dedup_lines(documents(spark, docs))) == row_multiset(
        [
            (2, "own line of two\nshort\nÉtude in minor", 4, 1),
            (1, docs[1][1], 4, 0),
            (1, "a shared line", 1, 0),
            (3, "", 1, 1),
            (None, "line without id", 2, 1),
            (4, "", 1, 0),
        ]
    )


def test_key_length_counts_characters_not_bytes(spark):
    deduped_df = dedup_lines(documents(spark, ["😀" * 9 + "\n" + "😀" * 10] * 2)).where(
        "doc_id = 1"
    )
    assert deduped_df.first().text == "😀" * 9


def test_run_encoded_bitmaps_can_be_persisted_and_applied(spark, tmp_path):
    lines = [f"line number {n}" for n in range(50_000)]
    docs = documents(
        spark, ["\n".join([*lines[:2], *lines[1000:40_000]]), "\n".join(lines)]
    )
    build_keep_bitmaps(docs).write.parquet(str(tmp_path / "bitmaps"))
    bitmaps_df = spark.read.parquet(str(tmp_path / "bitmaps"))
    assert row_multiset(bitmaps_df.select("doc_id", "keep")) == row_multiset(
        [(0, [(0, None)]), (1, [(2, 1000), (40_000, None)])]
    )
    deduped_row = apply_keep_bitmaps(docs.where("doc_id = 1"), bitmaps_df).first()
    assert deduped_row.text.split("\n") == lines[2:1000] + lines[40_000:]


def test_hot_line_is_spread_across_range_partitions_without_python_udfs(
    spark, monkeypatch
):
    text = format_string("accept all cookies\nline of document %d", "id")
    docs = spark.range(5, 6005, numPartitions=4).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    original_repartition = type(docs).repartitionByRange
    repartitioned_dfs = []

    def record_repartition(df, *columns):
        repartitioned_dfs.append(original_repartition(df, 8, *columns))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(type(docs), "repartitionByRange", record_repartition)
    deduped_df = dedup_lines(docs)
    plan = final_plan(deduped_df)
    assert "rangepartitioning" in plan and not re.search("Python|Pandas|Arrow", plan)
    assert row_multiset(
        deduped_df.groupBy("n_dropped").agg(count("*"), F.min("doc_id"))
    ) == row_multiset([(0, 1, 5), (1, 5999, 6)])
    assert (
        repartitioned_dfs[0]
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2500
    )
