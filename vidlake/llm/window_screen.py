"""A Bloom filter over the n-grams of all benchmark items, used to rule out most documents in one fast pass.

Its size is fixed regardless of the benchmark size. A saturated filter produces more false positives,
but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, collect_set, explode, expr, shiftright

from vidlake.llm.texts import make_row_udf, encode_utf8
from vidlake.workspace import checkpoint_with_metrics

N_PROBES = 8
WORDS_PER_BLOCK = 1 << 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Tokenizer = Callable[[bytes], Iterable[bytes]]


@dataclass(frozen=True)
class NgramBloomFilter:
    """A Bloom filter packed into 64-bit ``cells``. ``lengths`` holds the sizes of its n-grams, in words."""

    split: Tokenizer
    lengths: frozenset[int]
    cells: np.ndarray

    def suspects(self, text: Column | str) -> Column:
        """Return whether a text may contain a benchmark n-gram. False if the text is null or has no words."""
        return make_row_udf(lambda data: self.may_hold_window(data), "BOOLEAN")(
            encode_utf8(text)
        )

    def may_hold_window(self, text: bytes) -> bool:
        for ngram_hashes in _hash_ngrams(self.split(text), self.lengths):
            for probe in range(N_PROBES):
                positions = _bit_positions(ngram_hashes, probe, len(self.cells))
                ngram_hashes = ngram_hashes[
                    self.cells[positions >> 6] >> (positions & 63) & 1 == 1
                ]
                if not len(ngram_hashes):
                    break
            else:
                return True
        return False


def build_bloom_filter(
    items: DataFrame, tokenizer: Tokenizer, window: int, n_bytes: int
) -> NgramBloomFilter:
    """Build a Bloom filter of ``n_bytes`` from the ``window``-word n-grams in ``text``, adding shorter items whole."""
    n_cells = max(n_bytes // 8, 1)

    def hash_item(text: bytes) -> tuple[int, list[int]]:
        length = len(list(islice(tokenizer(text), window)))
        hash_batches = _hash_ngrams(tokenizer(text), {length})
        position_batches = (
            _bit_positions(hashes, probe, n_cells)
            for hashes in hash_batches
            for probe in range(N_PROBES)
        )
        return length, [
            position for batch in position_batches for position in batch.tolist()
        ]

    hashed_items = items.select(
        make_row_udf(hash_item, "length INT, slots ARRAY<BIGINT>")(
            encode_utf8("text")
        ).alias("item")
    )
    hashed_items, metrics = checkpoint_with_metrics(
        hashed_items.select("item.*"), lengths=collect_set("length")
    )
    nonzero_cells = (
        hashed_items.select(explode("slots").alias("slot"))
        .groupBy(shiftright("slot", 6).cast("int").alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return NgramBloomFilter(
        tokenizer, frozenset(metrics["lengths"]), cells.view(np.uint64)
    )


def _hash_ngrams(
    words: Iterable[bytes], lengths: Collection[int]
) -> Iterator[np.ndarray]:
    """Hash all word n-grams of the given lengths, in blocks that overlap by the maximum length."""
    max_length = max(lengths, default=0)
    word_hashes = map(xxhash.xxh3_64_intdigest, words)
    block = np.empty(0, np.uint64)
    while max_length and len(
        new_hashes := np.fromiter(islice(word_hashes, WORDS_PER_BLOCK), np.uint64)
    ):
        ngram_hashes = block = np.concatenate([block[-max_length:], new_hashes])
        for length in range(1, max_length + 1):
            if length in lengths:
                yield ngram_hashes
            ngram_hashes = ngram_hashes[:-1] * _MULTIPLIER + block[length:]


def _bit_positions(hashes: np.ndarray, probe: int, n_cells: int) -> np.ndarray:
    """Return each hash's bit position for the given probe, using double hashing."""
    return (hashes + probe * (hashes >> 32 | 1)) % (64 * n_cells)
