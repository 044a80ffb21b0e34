"""Tests for best-fit sequence packing and the layout of packed rows."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, final_plan
from vidlake.llm.packing import (
    Vocabulary,
    as_matrix,
    best_fit,
    pack_documents,
    write_packed,
)
from vidlake.llm.queries import VOCABULARY_FILE

BYTE_VOCABULARY = Vocabulary({bytes([value]): value for value in range(256)})
EOS_TOKEN_ID = 256


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def packed_ids(spark, vocabulary, text):
    packed_df = pack_documents(documents(spark, [text]).coalesce(1), vocabulary)
    rows = sorted(packed_df.collect(), key=lambda row: row.piece_nos)
    return np.concatenate(
        [np.frombuffer(row.token_ids, "<u2")[: row.n_tokens] for row in rows]
    ).tolist()


@settings(max_examples=300)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    remaining_capacities = []
    for length in lengths:
        best_fit_capacity = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit_capacity < capacity:
            remaining_capacities.remove(best_fit_capacity)
        remaining_capacities.append(best_fit_capacity - length)
    bins = best_fit(lengths, capacity)
    assert sorted(index for contents in bins for index in contents) == list(
        range(len(lengths))
    )
    assert sorted(
        capacity - sum(lengths[index] for index in contents) for contents in bins
    ) == sorted(remaining_capacities)


def test_writes_token_ids_offsets_and_per_segment_position_ids(spark, tmp_path):
    docs = documents(
        spark, [(1, "abcdefg"), (2, "x"), (None, None), (3, "yz")]
    ).coalesce(1)
    write_packed(
        pack_documents(docs, BYTE_VOCABULARY, row_length=5), str(tmp_path / "packed")
    )
    table = pq.read_table(tmp_path / "packed").sort_by("row_id")
    expected_ids = [
        [*b"abcde"],
        [*b"fg", EOS_TOKEN_ID, EOS_TOKEN_ID, EOS_TOKEN_ID],
        [*b"yz", EOS_TOKEN_ID, *b"x", EOS_TOKEN_ID],
    ]
    assert as_matrix(table["token_ids"], 5).tolist() == expected_ids
    assert as_matrix(table["position_ids"], 5).tolist() == [
        [0, 1, 2, 3, 4],
        [0, 1, 2, 0, 0],
        [0, 1, 2, 0, 1],
    ]
    assert table.drop(["row_id", "token_ids", "position_ids"]).to_pydict() == {
        "n_tokens": [5, 4, 5],
        "segment_offsets": [[0, 5], [0, 3, 4], [0, 3, 5]],
        "doc_ids": [[1], [1, None], [3, 2]],
        "piece_nos": [[0], [1, 0], [0, 0]],
    }


def test_small_pools_preserve_token_count_and_pack_efficiently_without_shuffle(spark):
    rng = random.Random(13)
    texts = ["x" * int(rng.expovariate(1 / 150)) for _ in range(2000)]
    packed_df = pack_documents(
        documents(spark, texts).coalesce(2),
        BYTE_VOCABULARY,
        row_length=256,
        pool_rows=200,
    )
    token_counts = [row.n_tokens for row in packed_df.collect()]
    assert (
        sum(token_counts)
        == sum(len(text) + 1 for text in texts)
        > 0.98 * 256 * len(token_counts)
    )
    assert "Exchange" not in final_plan(packed_df)


def test_packing_is_independent_of_input_order(spark):
    rows = [(n, "abcdef"[: n % 4]) for n in range(50)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, input_rows).coalesce(1), BYTE_VOCABULARY, 7)
        for input_rows in (rows, rows[::-1])
    )
    assert row_multiset(forward_df) == row_multiset(reversed_df)


def test_long_text_token_ids_match_unchunked_tokenization(spark, vocabulary):
    rng = random.Random(14)
    text = "".join(
        random_text(rng, 3)
        + rng.choice(["  ", "\n\n ", "'s ", " <|endoftext|> ", "é "])
        for _ in range(9000)
    )
    assert packed_ids(spark, vocabulary, text) == [
        *vocabulary.encoding().encode_ordinary(text),
        vocabulary.end_id,
    ]


@pytest.mark.parametrize("separator", ["\n", "\t\r\n", ",", "。", "2024", "'ll"])
def test_long_text_without_spaces_is_not_split_mid_word(spark, vocabulary, separator):
    text = separator.join(
        random.Random(15).choices(
            ["information", "understanding", "international"], k=20_000
        )
    )
    assert packed_ids(spark, vocabulary, text) == [
        *vocabulary.encoding().encode_ordinary(text),
        vocabulary.end_id,
    ]


def test_character_runs_longer_than_block_size_round_trip(spark, vocabulary):
    text = "é" * 70_000 + " " * 1_200_000 + "7" * 70_000 + "-" * 70_000
    assert (
        vocabulary.encoding().decode(packed_ids(spark, vocabulary, text)[:-1]) == text
    )


def test_large_vocabulary_uses_wider_token_id_dtype(spark):
    large_vocabulary = Vocabulary({**BYTE_VOCABULARY.ranks, b"ab": 70_000})
    table = pack_documents(
        documents(spark, ["abc"]), large_vocabulary, row_length=4
    ).toArrow()
    assert as_matrix(table["token_ids"], 4).tolist() == [
        [70_000, ord("c"), 70_001, 70_001]
    ]
