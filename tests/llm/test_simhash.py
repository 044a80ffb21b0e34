"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate removal."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, create_df
from vidlake.llm import gray_index
from vidlake.llm.gray_index import GrayTree, find_near_duplicate_edges
from vidlake.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash


def clustered_fingerprints(rng, n_values, free_bits):
    """Generate chains and clusters of fingerprints by flipping a few of the ``free_bits`` in earlier values."""
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    while len(values) < n_values:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randint(1, 5)))
        )
    return sorted(set(values))


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_brute_force(spark, width):
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É\xa0é\x0bx\x1fy z",
    ]
    texts += [
        "so " * 70_000 + random_text(rng, 99),
        " ".join(random_text(rng, 1) * 300 for _ in range(1500)),
    ]
    actual = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(simhash("text", width))
        .collect()
    )
    assert [value % 2**64 for (value,) in actual] == [
        brute_force.fingerprint(text, width) for text in texts
    ]


def test_gray_tree_finds_exactly_the_pairs_within_masked_hamming_distance(monkeypatch):
    rng = random.Random(8)
    patterns = np.array(clustered_fingerprints(rng, 301, range(64)), np.uint64)
    masks = np.array(
        [(2**64 - 1) >> rng.choice([0, 0, 20]) for _ in patterns], np.uint64
    )
    differences = (patterns[:, None] ^ patterns) & masks[:, None] & masks
    expected = np.argwhere(
        (np.bitwise_count(differences) <= 3) & (differences & np.uint64(255) == 0)
    )
    monkeypatch.setattr(gray_index, "MAX_FRONTIER", 50)
    batches = GrayTree(patterns, masks).search(patterns, masks, 3, np.uint64(255))
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
        map(tuple, expected)
    )


@pytest.mark.parametrize(
    "max_distance, free_bits, block_size",
    [
        (2, range(64), 8192),
        (2, range(64), 7),
        (2, range(14), 40),
        (3, range(20, 64), 25),
        (0, range(64), 100),
    ],
)
def test_connected_components_match_brute_force_regardless_of_banding(
    spark, max_distance, free_bits, block_size
):
    values = clustered_fingerprints(random.Random(9), 1200, free_bits)
    signed_df = create_df(
        spark,
        [(value - (value >> 63 << 64),) for value in values],
        "fingerprint BIGINT",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(
            signed_df, max_distance, block_size
        ).collect()
    ]
    assert brute_force.connected_components(
        values, edges
    ) == brute_force.near_duplicate_components(values, max_distance)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    hypercube_df = spark.range(1 << 13).toDF("fingerprint")
    assert find_near_duplicate_edges(hypercube_df, 2).count() < 4 * (1 << 13)


def test_keeps_one_row_per_group_of_exact_or_near_duplicates(spark):
    rng = random.Random(10)
    text = random_text(rng, 5000)
    other_text = random_text(rng, 50)
    null_id_text = random_text(rng, 50)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (None, text.upper()),
        (7, other_text),
        (7, other_text),
        (None, null_id_text),
    ]
    rows += [(9, None), (8, "")]
    docs_df = documents(spark, rows).withColumn("document", lit("extra"))
    assert row_multiset(
        near_duplicate_groups(docs_df).drop("fingerprint")
    ) == row_multiset(
        [(4, 2), (2, 2), (None, 2), (7, 7), (7, 7), (None, None), (9, 8), (8, 8)]
    )
    assert row_multiset(drop_near_duplicates(docs_df)) == row_multiset(
        [(*rows[n], "extra") for n in (1, 3, 5, 7)]
    )
