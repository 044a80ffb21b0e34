"""Tests for language filters: multiple languages, false positives, long texts and document filtering."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, create_df
from vidlake.llm import language_id
from vidlake.llm.language_id import (
    identify_languages,
    filter_by_language,
    fit_language_filters,
)

# Eleven synthetic languages with overlapping alphabets, enough to need more than one byte per filter slot.
ALPHABETS = {
    f"l{n:02}": "abcdefghijklmnopqrstuvéñж"[2 * n : 2 * n + 5] for n in range(11)
}
EXAMPLE_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(3)
    examples = [
        (random_text(rng, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(5)
    ]
    return fit_language_filters(
        create_df(
            spark,
            [*examples, (None, "l00"), ("zzz", None), ("123", "digits")],
            EXAMPLE_SCHEMA,
        )
    )


def test_identifies_language_of_unseen_texts_case_insensitively(spark, filters):
    rng = random.Random(4)
    rows = [
        (random_text(rng, 30, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    predictions = identify_languages(
        create_df(spark, rows, EXAMPLE_SCHEMA), filters
    ).collect()
    assert filters.languages == list(ALPHABETS)
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in predictions)


def test_scores_entire_long_text_regardless_of_block_size(filters, monkeypatch):
    rng = random.Random(5)
    text = f"{random_text(rng, 1000, ALPHABETS['l00'])} {random_text(rng, 3000, ALPHABETS['l08'])}".encode()
    single_block_scores = filters.shares(text)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 101)
    assert single_block_scores.argmax() == 8 and np.allclose(
        filters.shares(text), single_block_scores
    )


def test_saturated_filter_scores_are_corrected_for_false_positives(spark):
    rng = random.Random(6)
    examples = [
        (random_text(rng, 20_000, "abcdefgh"), "rich"),
        (random_text(rng, 100, "xy"), "poor"),
    ]
    saturated_filters = fit_language_filters(
        create_df(spark, examples, EXAMPLE_SCHEMA), slot_bits=13
    )
    assert saturated_filters.false_positive_rates[1] > 0.5
    sparse_score, saturated_score = saturated_filters.shares(
        f"{random_text(rng, 7000, 'ijklmnopqrst')} {random_text(rng, 3000, 'xy')}".encode()
    )
    assert sparse_score == pytest.approx(0.3, abs=0.02) and saturated_score < 0.15


def test_drops_rejected_documents_and_leaves_others_unchanged(spark, filters):
    docs = documents(
        spark, ["abc cab bade", "ijk kilm mil", "wxyz zyxw", "1 2 3", "", None]
    )
    assert row_multiset(filter_by_language(docs, filters)) == row_multiset(
        [(0, "abc cab bade"), (1, "ijk kilm mil")]
    )
    assert row_multiset(
        filter_by_language(docs, filters, wanted=["l04"])
    ) == row_multiset([(1, "ijk kilm mil")])


def test_untrained_filters_predict_und_and_drop_only_texts_without_letters(spark):
    untrained_filters = fit_language_filters(
        create_df(spark, [("abc", None)], EXAMPLE_SCHEMA)
    )
    docs = documents(spark, ["abc", "123", None])
    assert row_multiset(
        identify_languages(docs, untrained_filters).select("lang_pred", "score")
    ) == {("und", 0.0): 3}
    assert row_multiset(filter_by_language(docs, untrained_filters)) == row_multiset(
        [(0, "abc")]
    )


def test_ties_are_broken_by_language_sort_order(spark):
    identical_filters = fit_language_filters(
        create_df(spark, [("same words", "b"), ("same words", "a")], EXAMPLE_SCHEMA)
    )
    assert (
        identify_languages(documents(spark, ["same"]), identical_filters)
        .first()
        .lang_pred
        == "a"
    )
