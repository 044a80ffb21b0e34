"""Test the bit-sliced index and blockwise top-k search against brute-force inner products."""

import numpy as np
import pytest

from tests.support import row_multiset, final_plan, create_df
from vidlake.llm.bit_slices import BitSlicedIndex
from vidlake.llm.top_k import quantise_embeddings, top_inner_products

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def best(query_id, query, ids, vectors, k):
    scored = [
        (-int(vector @ query), int(vec_id))
        for vec_id, vector in zip(ids, vectors)
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


@pytest.mark.parametrize("n_rows", [1, 3, 64, 200])
@pytest.mark.parametrize("width, largest", [(1, 0), (3, 1), (17, 200), (2, 2**31 - 1)])
def test_index_matches_brute_force_inner_products(n_rows, width, largest):
    rng = np.random.default_rng(n_rows)
    ids = rng.permutation(n_rows)
    query_ids = np.arange(9)
    vectors, queries = (
        rng.integers(-largest, largest + 1, (count, width)) for count in (n_rows, 9)
    )
    actual = zip(*BitSlicedIndex(ids, vectors).top(queries, query_ids, 5))
    expected = [
        (query_id, *hit)
        for query_id in query_ids
        for hit in best(query_id, queries[query_id], ids, vectors, 5)
    ]
    assert sorted(actual) == sorted(expected)


def test_multi_block_search_matches_brute_force_without_a_join(spark):
    values = np.random.default_rng(1).integers(-3, 4, (150, 5))
    vectors_df = create_df(
        spark,
        [(n, (row / 256).tolist()) for n, row in enumerate(values)],
        VECTOR_SCHEMA,
    )
    top_k_df = top_inner_products(vectors_df, vectors_df, 4, block_rows=40)
    rankings = [
        enumerate(best(n, query, range(150), values, 4), 1)
        for n, query in enumerate(values)
    ]
    assert row_multiset(top_k_df) == row_multiset(
        [(n, rank, *hit) for n, ranking in enumerate(rankings) for rank, hit in ranking]
    )
    assert "Join" not in final_plan(top_k_df)


def test_quantisation_rounds_down_and_drops_invalid_vectors(spark):
    rows = [
        (1, [-0.001, 0.999]),
        (2, []),
        (3, [1e30]),
        (4, [float("-inf")]),
        (5, [None]),
        (6, None),
        (None, [1.0]),
    ]
    assert row_multiset(
        quantise_embeddings(create_df(spark, rows, VECTOR_SCHEMA))
    ) == row_multiset([(1, [-1, 255]), (2, [])])
