"""Test each corpus query on typical, edge-case and empty tables against SQL, brute force or held-out labels."""

import os
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import read_records, run_statement
from tests.support import row_multiset
from vidlake.llm import queries
from vidlake.llm.packing import Vocabulary
from vidlake.llm.sql_definitions import build_corpus_sql, list_corpus_queries

SCHEMAS = {
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    "deduplicated_lines": "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "document_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    "simhash_groups": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "benchmark_overlap": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    "packed_tokens": (
        "row_id:bigint,n_tokens:int,token_ids:binary,position_ids:binary,segment_offsets:array<int>,"
        "doc_ids:array<bigint>,piece_nos:array<int>"
    ),
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "nearest_embeddings": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}
parametrize_nonempty_corpora = pytest.mark.parametrize(
    "corpus", ["ordinary", "awkward"]
)


@pytest.fixture(scope="module")
def result(spark, corpora):
    """Run the queries concurrently and yield a function that looks up their rows by query name and corpus."""

    def run_query(name, data_dir):
        df = getattr(queries, name)(spark, data_dir)
        assert df.schema.simpleString() == f"struct<{SCHEMAS[name]}>"
        return df.collect()

    pool = ThreadPoolExecutor(6)
    futures = {
        (name, corpus): pool.submit(run_query, name, corpora[corpus])
        for name in SCHEMAS
        for corpus in corpora
    }
    yield lambda name, corpus: futures[name, corpus].result()
    pool.shutdown(cancel_futures=True)


def in_fold(doc_id, fold, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize("name", SCHEMAS)
def test_query_returns_no_rows_for_empty_tables(result, name):
    assert result(name, "empty") == []


@parametrize_nonempty_corpora
@pytest.mark.parametrize("name", list_corpus_queries())
def test_query_matches_sql_definition(result, corpora, name, corpus):
    rows = result(name, corpus)
    columns, expected = run_statement(corpora[corpus], build_corpus_sql(name))
    assert list(rows[0].asDict()) == columns
    assert row_multiset(rows) == row_multiset(expected)


@parametrize_nonempty_corpora
def test_predicts_known_language_unless_document_has_no_letters(
    result, corpora, corpus
):
    docs = read_records(corpora[corpus])
    rows = result("document_languages", corpus)
    expected = [
        (doc["doc_id"], not any(map(str.isalpha, doc["text"] or ""))) for doc in docs
    ]
    assert row_multiset(
        [(row.doc_id, row.lang_pred == "und") for row in rows]
    ) == row_multiset(expected)
    assert {row.lang_pred for row in rows} <= {doc["lang"] for doc in docs} - {None} | {
        "und"
    }
    assert all(
        0 <= row.score <= 1 and row.held_out == in_fold(row.doc_id, 2, 4)
        for row in rows
    )


def test_language_detection_meets_held_out_accuracy_threshold(result, corpora):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_records(corpora["ordinary"])}
    correct = [
        row.lang_pred == labels[row.doc_id]
        for row in result("document_languages", "ordinary")
        if row.held_out
    ]
    assert np.mean(correct) >= 0.98


@parametrize_nonempty_corpora
def test_shards_are_assigned_by_cumulative_size_in_id_order(result, corpora, corpus):
    rows = sorted(
        result("document_shards", corpus), key=lambda row: (row.shard, row.slot)
    )
    encoded = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_records(corpora[corpus])
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert row_multiset([row[:4] for row in rows]) == row_multiset(expected)
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id))
    assert [(row.shard, row.slot) for row in rows] == list(
        brute_force.shard_assignments([row.size for row in rows], 40)
    )


@parametrize_nonempty_corpora
def test_simhash_groups_match_brute_force(result, corpora, corpus):
    fingerprints = [
        (doc["doc_id"], brute_force.fingerprint(doc["text"]))
        for doc in read_records(corpora[corpus])
    ]
    expected = []
    for component in brute_force.near_duplicate_components(
        value for _, value in fingerprints
    ):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    assert row_multiset(result("simhash_groups", corpus)) == row_multiset(expected)


@parametrize_nonempty_corpora
def test_packed_rows_decode_to_original_documents(result, corpora, corpus):
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    encoding = vocabulary.encoding()
    end_id = vocabulary.end_id
    chunks = []
    for row in result("packed_tokens", corpus):
        segments = np.split(
            np.frombuffer(row.token_ids, "<u2"), row.segment_offsets[1:]
        )
        chunks += zip(row.piece_nos, row.doc_ids, segments)
    token_buffers, decoded = defaultdict(list), []
    for _, doc_id, token_ids in sorted(chunks, key=lambda chunk: chunk[0]):
        token_buffers[doc_id] += token_ids.tolist()
        if token_ids[-1] == end_id:
            decoded.append((doc_id, encoding.decode(token_buffers.pop(doc_id)[:-1])))
    assert row_multiset(decoded) == row_multiset(
        [(doc["doc_id"], doc["text"] or "") for doc in read_records(corpora[corpus])]
    )


@parametrize_nonempty_corpora
def test_source_mix_is_within_tolerance_of_targets(result, corpora, corpus):
    docs = read_records(corpora[corpus])
    rows = result("source_mix", corpus)
    sizes, targets = brute_force.source_targets(docs)
    source_stats = {
        source: (size, round(targets[source], 3)) for source, size in sizes.items()
    }
    expected = [
        (doc["doc_id"], brute_force.n_words(doc["text"]), *source_stats[doc["source"]])
        for doc in docs
    ]
    assert row_multiset(
        [(*row[:3], round(row.target, 3)) for row in rows]
    ) == row_multiset(expected)
    assert len(set(sizes.values())) == len(sizes)
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source_size == size and row.size]
        max_doc_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_doc_size / 2
        )
        assert {row.taken / row.size for row in source_rows} <= {
            targets[source] // size,
            -(-targets[source] // size),
        }


@parametrize_nonempty_corpora
def test_every_document_gets_a_toxicity_score(result, corpora, corpus):
    rows = result("toxicity_scores", corpus)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc["doc_id"] for doc in read_records(corpora[corpus])
    )
    for row in rows:
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= 0.7)
            and row.held_out == in_fold(row.doc_id, 1, 3)
        )


def test_toxicity_meets_held_out_recall_and_false_positive_thresholds(result, corpora):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_records(corpora["ordinary"], "labels")
    }
    confusion = Counter(
        (labels.get(r.doc_id), r.predicted)
        for r in result("toxicity_scores", "ordinary")
        if r.held_out
    )
    assert confusion[1, 1] >= 0.75 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.02 * confusion[0, 0]
