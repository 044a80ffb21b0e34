"""Group near-duplicate documents by their SimHash fingerprints.

Fingerprints are deduplicated before the similarity search, so any number of exact duplicates costs
no more to search than a single document.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, to_json

from vidlake.llm.gray_index import find_near_duplicate_edges
from vidlake.llm.rows import document_key, unnest_row, nest_row
from vidlake.llm.texts import make_row_udf, encode_utf8, words
from vidlake.operators.graphs import connected_components
from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import first_per_key
from vidlake.workspace import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLES_PER_BLOCK = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return make_row_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "BIGINT"
    )(encode_utf8(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. Null or blank
    texts are matched normally using fingerprint 0. Empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    labeled = skew_join(
        fingerprints,
        _find_representatives(fingerprints, max_distance).drop("document"),
        ["fingerprint"],
    )
    return labeled.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group in ``near_duplicate_groups``.

    Ties are broken by text hash and then by the remaining columns, so exact duplicates reduce to one row.
    """
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = representatives.filter(
        col("document") == col("leader")
    ).select("document")
    other_columns = to_json(col("row").dropFields("text"))
    deduplicated = first_per_key(
        nest_row(docs, document=document_key()), ["document"], [other_columns]
    )
    return unnest_row(deduplicated.join(representative_keys, "document", "left_semi"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return checkpointed(
        docs.select(document_key(), simhash("text", shingle_words)).toDF(
            "document", "fingerprint"
        )
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``document`` key and that of its component (``leader``)."""
    distinct = checkpointed(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    labeled = checkpointed(distinct.join(components, "fingerprint", "left"))
    connected = labeled.filter(isnotnull("component"))
    representatives = connected.groupBy("component").agg(
        F.min("document").alias("leader")
    )
    singletons = labeled.filter(isnull("component")).withColumn(
        "leader", col("document")
    )
    return singletons.unionByName(
        skew_join(connected, representatives, ["component"])
    ).drop("component")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    word_iter = words(text.lower())
    first_words = list(islice(word_iter, shingle_words))
    iterators = tee(chain(first_words, word_iter), len(first_words))
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(iterators)
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, SHINGLES_PER_BLOCK), np.uint64)):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(block)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])
