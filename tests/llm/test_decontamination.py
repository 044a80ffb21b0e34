"""Tests for the suffix automaton, the contamination threshold and span removal."""

import random
import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import length, lit

from tests.llm import brute_force
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, final_plan, create_df
from vidlake.llm.decontamination import Decontaminator
from vidlake.llm.suffix_automaton import SuffixAutomaton
from vidlake.llm.window_screen import WORDS_PER_BLOCK, build_bloom_filter

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def text_strategy(max_words):
    return st.lists(st.sampled_from("abc"), max_size=max_words).map(" ".join)


@settings(max_examples=500)
@given(st.lists(text_strategy(9), max_size=5), text_strategy(40), st.integers(1, 6))
def test_automaton_matches_brute_force(items, text, window):
    automaton = SuffixAutomaton(
        [(str(n), item.encode().split()) for n, item in enumerate(items)], window
    )
    n_words, spans, matched_ids = automaton.scan(text.encode().split())
    words, expected_positions, expected_ids = brute_force.benchmark_hits(
        text, enumerate(items), window
    )
    assert (n_words, sorted(matched_ids)) == (len(words), expected_ids)
    assert [position for span in spans for position in range(*span)] == sorted(
        expected_positions
    )
    assert len(automaton.moves) <= 1 + 2 * sum(len(item.split()) for item in items)


@pytest.mark.parametrize(
    "part_bytes, screen_bytes", [(10**6, 10**6), (150, 10**6), (300, 8)]
)
def test_report_matches_brute_force_for_one_or_many_benchmark_chunks(
    spark, part_bytes, screen_bytes
):
    rng = random.Random(11)
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(3, 12)))) for n in range(20)
    ]
    docs = [
        (n % 30, " ".join(rng.choices("abcd", k=rng.randint(0, 40)))) for n in range(40)
    ]
    decontaminator = Decontaminator(
        create_df(spark, items, BENCHMARK_SCHEMA),
        window=5,
        part_bytes=part_bytes,
        screen_bytes=screen_bytes,
    )
    rows = decontaminator.report(documents(spark, docs + docs[:3])).collect()
    assert row_multiset([row[:2] for row in rows]) == row_multiset(docs + docs[:3])
    for row in rows:
        words, expected_positions, expected_ids = brute_force.benchmark_hits(
            row.text, items, 5
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(expected_positions),
            expected_ids,
        )


def test_bloom_filter_has_no_false_negatives_and_rejects_non_matches(spark):
    benchmark_df = create_df(
        spark,
        [(1, "v w x y z"), (2, "short one"), (3, ""), (4, None)],
        BENCHMARK_SCHEMA,
    )
    bloom_filter = build_bloom_filter(benchmark_df, bytes.split, window=4, n_bytes=1024)
    cross_block_text = b"pad " * (WORDS_PER_BLOCK - 2) + b"w x y z"
    assert all(
        map(
            bloom_filter.may_hold_window,
            [b"v w x y", b"a short one here", cross_block_text],
        )
    )
    assert not any(
        map(
            bloom_filter.may_hold_window,
            [b"", b"short", b"x y z", b"y x w v", b"one short"],
        )
    )


def test_pickled_bloom_filter_works_without_vidlake_installed(spark):
    bloom_filter = build_bloom_filter(
        create_df(spark, [(1, "a b")], BENCHMARK_SCHEMA),
        bytes.split,
        window=2,
        n_bytes=64,
    )
    script = "import pickle, sys; sys.modules['vidlake'] = None; assert pickle.load(sys.stdin.buffer)(b'a b c')"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(bloom_filter.may_hold_window),
        check=True,
    )


def test_corpus_is_scanned_twice_regardless_of_benchmark_chunk_count(spark):
    rng = random.Random(13)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(n, random_text(rng, 20)) for n in range(10)]
    clean_texts = [None, "", *(random_text(rng, 50) for _ in range(88))]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, clean_texts + [text for _, text in items])
    decontaminator = Decontaminator(
        create_df(spark, items, BENCHMARK_SCHEMA), part_bytes=300, screen_bytes=4096
    )
    assert row_multiset(
        decontaminator.clean(docs.mapInArrow(count_rows, docs.schema))
    ) == row_multiset(enumerate(clean_texts))
    assert rows_read.value == 2 * 100


def test_drops_documents_at_threshold_and_removes_spans_below_it(spark):
    rng = random.Random(12)
    item = "Wer schrieb, über NACHT: vier?"
    filler = [random_text(rng, 1) for _ in range(96)]
    texts = [
        " ".join([*filler[:95], item]),
        f"({item}) " + " ".join(filler),
        "wer schrieb über nacht",
        None,
    ]
    docs = documents(spark, texts).withColumn("n_chars", lit(-1))
    cleaned_df = Decontaminator(
        create_df(spark, [(1, item.lower())], BENCHMARK_SCHEMA)
    ).clean(docs, {"n_chars": length})
    expected_text = "(?) " + " ".join(filler)
    assert row_multiset(cleaned_df) == row_multiset(
        [(1, expected_text, len(expected_text)), (2, texts[2], -1), (3, None, -1)]
    )
    plan = final_plan(cleaned_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_removes_spans_anywhere_in_very_long_text(spark):
    passage = " ".join(f"word{n}" for n in range(13))
    padding = "pad " * (2**18 - 5)
    decontaminator = Decontaminator(
        create_df(spark, [(1, passage), (2, "solo")], BENCHMARK_SCHEMA)
    )
    cleaned_df = decontaminator.clean(
        documents(spark, [f"{padding}{passage} pad solo {padding}{passage}"])
    )
    assert cleaned_df.first().text == f"{padding} pad  {padding}"


def test_empty_benchmark_leaves_documents_unchanged(spark):
    docs = documents(spark, ["some words", None])
    assert row_multiset(
        Decontaminator(create_df(spark, [], BENCHMARK_SCHEMA)).clean(docs)
    ) == row_multiset(docs)
