"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import random_text, read_records, write_corpus
from tests.support import row_multiset
from vidlake.llm.queries import read_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    passage = random_text(rng, 20)
    long_text = random_text(rng, 4000)
    clean_text = random_text(rng, 500)
    texts = [long_text, *(random_text(rng, 100) for _ in range(99))]
    texts += ["404 - 500", "xyzzy wuv", f"{long_text} again", texts[1]]
    texts += [f"{random_text(rng, 50)} {passage}", f"{clean_text} {passage}"]
    docs = [
        (n, text, "aa" if n < 100 else None, f"s{n % 3}", len(text))
        for n, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=[(1, passage)])
    current_df = read_corpus(spark, corpus_dir)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, current_df, corpus_dir).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
        current_df, stage_outputs[name] = read_corpus(
            spark, corpus_dir, name
        ), read_records(corpus_dir, name)

    def get_stage_rows(name):
        return row_multiset([list(doc.values())[:5] for doc in stage_outputs[name]])

    assert get_stage_rows("language_id") == row_multiset(docs[:100] + docs[102:])
    assert get_stage_rows("simhash_near_dedup") == row_multiset(docs[:100] + docs[104:])
    assert get_stage_rows("decontamination") == row_multiset(
        [*docs[:100], (105, f"{clean_text} ", None, "s0", len(clean_text) + 1)]
    )
    assert (
        get_stage_rows("source_mixing").keys()
        < get_stage_rows("decontamination").keys()
    )
    word_counts = Counter()
    for doc in stage_outputs["source_mixing"]:
        word_counts[doc["source"]] += brute_force.n_words(doc["text"])
    _, targets = brute_force.source_targets(stage_outputs["decontamination"])
    assert all(
        abs(word_counts[source] - targets[source]) <= tolerance
        for source, tolerance in dict(s0=2000, s1=50, s2=50).items()
    )
    assert get_stage_rows("sharding") == get_stage_rows("source_mixing")
    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/shards"])
    assert row_multiset(
        spark.read.parquet(f"{corpus_dir}/shards").select(current_df.columns)
    ) == row_multiset(current_df)


@pytest.mark.parametrize("corpus", ["awkward", "empty"])
def test_handles_edge_case_rows_and_conflicting_column_names(spark, corpora, corpus):
    input_df = read_corpus(spark, corpora[corpus])
    result_df = corpus_pipeline.run(spark, corpora[corpus])
    rows = result_df.orderBy("shard", "slot").collect()
    assert result_df.columns == list(
        dict.fromkeys([*input_df.columns, "size", "shard", "slot"])
    )
    assert bool(rows) == (corpus == "awkward")
    assert [(row.shard, row.slot) for row in rows] == list(
        brute_force.shard_assignments([row.size for row in rows], 40)
    )
    modified_columns = ["size", "shard", "slot", "text", "n_chars"]
    assert (
        row_multiset(result_df.drop(*modified_columns)).keys()
        <= row_multiset(input_df.drop(*modified_columns)).keys()
    )
