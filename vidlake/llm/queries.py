"""Queries that run the operators with production settings on the full tables of a corpus directory.

The directory contains the Parquet tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, format_string, lit, sha2, size

from vidlake.llm.decontamination import Decontaminator
from vidlake.llm.language_id import identify_languages, fit_language_filters
from vidlake.llm.line_dedup import dedup_lines
from vidlake.llm.mixing import Mixture, cyclic_weights
from vidlake.llm.packing import Vocabulary, pack_documents, write_packed
from vidlake.llm.sharding import assign_shards
from vidlake.llm.simhash import near_duplicate_groups
from vidlake.llm.texts import encode_utf8
from vidlake.llm.top_k import top_inner_products
from vidlake.llm.toxicity import train_toxicity_model, score_toxicity
from vidlake.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from vidlake.sources.dataset import table_path
from vidlake.workspace import new_scratch_path

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
TOXICITY_THRESHOLD = 0.7


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a table in a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the most specific matching URL rule. Unmatched pages are allowed."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"),
        create_rule_table(spark, URL_RULES),
        keep=["page_id"],
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop previously seen lines and return each document's line counts and the SHA-256 of its remaining text."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _in_fold(2, n_folds=4)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 40 shards of roughly equal byte size.

    ``law`` records the sharding strategy: balanced by bytes. Adding shards recomputes every boundary,
    so ``grown_shard`` is null. Null text is treated as empty, so its checksum is 0.
    """
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", crc32(encode_utf8("text")).alias("text_crc32")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and the SHA-256 of the matched item ids."""
    report = Decontaminator(read_corpus(spark, data_dir, "benchmark")).report(
        read_corpus(spark, data_dir)
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize all documents and write packed rows of 2,048 token ids to the shared scratch directory.

    The vocabulary defaults to ``VOCABULARY_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = Vocabulary.load(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return write_packed(
        pack_documents(read_corpus(spark, data_dir), vocabulary),
        new_scratch_path(spark, "packed"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mixture with source weights cycling through 5, 2, 1."""
    docs = read_corpus(spark, data_dir)
    decisions = Mixture(cyclic_weights(docs, SOURCE_WEIGHTS)).decisions(docs)
    return decisions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one third of the labels from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _in_fold(1, n_folds=3)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold by CRC32. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
