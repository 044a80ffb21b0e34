"""Tests for source mixing: targets, epochs, quality weights and determinism."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit

from tests.llm.corpus import partition_sizes
from tests.support import row_multiset, final_plan, create_df
from vidlake.llm.mixing import Mixture, cyclic_weights, prose_quality
from vidlake.session import settings


def corpus(spark, **doc_counts):
    """Create the given number of single-word documents per source. The keyword ``null`` maps to a null source."""
    sources = [
        None if source == "null" else source
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows = [(n, f"word{n}", source) for n, source in enumerate(sources)]
    return create_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")


def weights(spark, **source_weights):
    rows = [
        (None if source == "null" else source, weight)
        for source, weight in source_weights.items()
    ]
    return create_df(spark, rows, "source STRING, weight DOUBLE")


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = corpus(spark, null=1, b=2, é=1, B=1, z=1)
    assert dict(cyclic_weights(docs, [5, 2, 1]).collect()) == {
        "B": 5,
        "b": 2,
        "z": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    docs = corpus(spark, tiny=2, small=10, null=20, large=60, unlisted=8)
    rows = (
        Mixture(weights(spark, tiny=10, small=5, null=3, large=1, absent=50))
        .decisions(docs)
        .collect()
    )
    assert {row.source: row.target for row in rows} == {
        "tiny": 6,
        "small": 30,
        None: 48,
        "large": 16,
        "unlisted": 0,
    }
    assert Counter((row.source, row.copies) for row in rows) == {
        ("tiny", 3): 2,
        ("small", 3): 10,
        (None, 2): 12,
        (None, 3): 8,
        ("large", 0): 44,
        ("large", 1): 16,
        ("unlisted", 0): 8,
    }


def test_sampling_is_weighted_by_quality(spark):
    def score_quality(_):
        return get(lit([1.0, 3.0, None, -1.0]), (col("doc_id") % 4).cast("int"))

    mixed_df = Mixture(
        weights(spark, web=1), total_share=0.2, quality=score_quality
    ).apply(corpus(spark, web=20_000))
    sample_counts = Counter(row.doc_id % 4 for row in mixed_df.collect())
    assert sample_counts[0] + sample_counts[1] == 4000 == sample_counts.total()
    assert 1 - sample_counts[1] / 5000 == pytest.approx(
        (1 - sample_counts[0] / 5000) ** 3, abs=0.03
    )


def test_output_matches_decisions_for_any_partitioning_without_shuffling_texts(spark):
    docs = corpus(spark, a=100, b=300)
    mixture = Mixture(weights(spark, a=2, b=1))
    expected_copies = Counter(
        {row.doc_id: row.copies for row in mixture.decisions(docs).collect()}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_df = mixture.apply(docs.coalesce(2))
        assert (
            mixed_df.columns == docs.columns
            and Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
        )
        assert "hashpartitioning" not in final_plan(mixed_df)
    assert row_multiset(Mixture(mixture.weights, seed=1).apply(docs)) != row_multiset(
        mixed_df
    )


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    duplicates_df = spark.range(4000, numPartitions=2).selectExpr(
        "bigint(null) AS doc_id",
        "'once again' AS text",
        "string(null) AS source",
        "id % 5 AS turn",
    )
    docs = corpus(spark, web=4000).withColumn("turn", lit(0)).union(duplicates_df)
    mixture = Mixture(weights(spark, web=1, null=11))
    word_counts_df = (
        mixture.decisions(docs)
        .groupBy("source", "target")
        .agg(F.sum(col("copies") * col("size")))
    )
    assert row_multiset(word_counts_df) == row_multiset(
        [("web", 1000.0, 1000), (None, 11_000.0, 11_000)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = mixture.apply(docs)
        rows_per_partition = partition_sizes(mixed_df.filter(isnull("source")))
    assert sum(rows_per_partition) == 5500 and len(rows_per_partition) >= 4
    assert row_multiset(mixture.apply(docs.repartition(3))) == row_multiset(mixed_df)


def test_prose_scores_higher_than_all_caps_and_symbols(spark):
    texts_df = create_df(
        spark,
        [("Une phrase très simple.",), ("BUY!! $$$ NOW",), ("",), (None,)],
        "text STRING",
    )
    prose_score, spam_score, empty_score, null_score = (
        row[0] for row in texts_df.select(prose_quality(col("text"))).collect()
    )
    assert (
        prose_score > 0.6
        and spam_score < 0.01
        and empty_score is None
        and null_score is None
    )
