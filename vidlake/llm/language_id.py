"""Language identification with one Bloom filter of n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so a few probes return all languages
that contain an n-gram. The predicted language is the one that contains the most of a text's n-grams,
after correcting for each filter's false positive rate. N-grams are sequences of three and four UTF-8
bytes in lowercased words, including word boundaries.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, regexp_like

from vidlake.llm.rows import unnest_row, with_fields, nest_row
from vidlake.llm.texts import BLOCK_BYTES, make_row_udf, encode_utf8
from vidlake.workspace import (
    checkpointed,
    checkpoint_and_count,
    checkpoint_lookup_table,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_LANGUAGES = 1024

# One odd multiplier for each of the filters' multiply-shift hash functions.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``i`` of ``slices[lane, slot]`` belongs to language ``8 * lane + i``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, text: bytes) -> np.ndarray:
        """Estimate the fraction of the text's n-grams that each language contains."""
        mask_counts = np.zeros((len(self.slices), 256))
        n_ngrams = 0
        for ngrams in _ngram_blocks(text):
            slots = _hash_to_slots(ngrams, self.slices.shape[1])
            for lane, table in enumerate(self.slices):
                mask_counts[lane] += np.bincount(
                    np.bitwise_and.reduce(table.take(slots)), minlength=256
                )
            n_ngrams += len(ngrams)
        hit_rates = (mask_counts @ _BYTE_TO_BITS).ravel()[: len(self.languages)] / max(
            n_ngrams, 1
        )
        return np.maximum(hit_rates - self.false_positive_rates, 0) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred, score``. See ``identify_languages`` for details."""

        def predict_language(data: bytes, has_letter: bool) -> tuple[str, float]:
            if not has_letter or not self.languages:
                return UNDETERMINED, 0.0
            scores = self.shares(data)
            return self.languages[scores.argmax()], scores.max()

        return make_row_udf(predict_language, "lang_pred STRING, score DOUBLE")(
            encode_utf8(text), _has_letter(text)
        )


def fit_language_filters(
    examples: DataFrame,
    min_share: float = 1e-5,
    max_share_ratio: float = 4.0,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Build Bloom filters with ``2 ** slot_bits`` slots from the ``text`` and ``lang`` of all ``examples``.

    In a large corpus every n-gram appears in every language. An n-gram is therefore added to a language's
    filter only if its relative frequency is at least ``min_share``, which also bounds the number of entries,
    and it is not over ``max_share_ratio`` times as frequent in another language. Rows with a null language
    or no words are ignored.
    """
    labelled = examples.filter(isnotnull("lang")).select(
        col("lang").cast("string"), encode_utf8("text").alias("text")
    )
    counts = labelled.mapInArrow(
        _count_ngrams, "lang STRING, ngram BIGINT, n BIGINT"
    ).groupBy("lang", "ngram")
    counts = checkpointed(counts.agg(F.sum("n").alias("n")))
    totals, n_languages = checkpoint_and_count(
        counts.groupBy("lang").agg(F.sum("n").alias("total"))
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, but the filters hold at most {MAX_LANGUAGES} languages"
        )
    share = col("n") / col("total")
    n_slots = 1 << slot_bits

    def build_filter(group_key: tuple, group: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[_hash_to_slots(group["ngram"].to_numpy().astype(np.uint32), n_slots)] = (
            True
        )
        return pa.table(
            {"lang": [group_key[0].as_py()], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = sorted(
        counts.join(checkpoint_lookup_table(totals), "lang")
        .filter(share >= min_share)
        .withColumn("best_share", F.max(share).over(Window.partitionBy("ngram")))
        .filter(share * max_share_ratio >= col("best_share"))
        .select("lang", "ngram")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang STRING, bits BINARY")
        .collect()
    )
    slices = np.zeros((-(-len(filters) // 8), n_slots), np.uint8)
    fill_rates = np.zeros(len(filters))
    for index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        slices[index // 8] |= bits << (index % 8)
        fill_rates[index] = bits.mean()
    return LanguageFilters(
        [row.lang for row in filters], slices, fill_rates ** len(_HASH_MULTIPLIERS)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that the predicted language contains.

    The prediction uses the full text and no other column. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if no language was fitted. Ties go to the language that sorts first. Each
    input row, including duplicates, produces one output row.
    """
    return with_fields(docs, filters.identify("text"))


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all fitted languages. If it is omitted and no language was fitted, only texts
    without letters are dropped.
    """
    if not filters.languages and wanted is None:
        return docs.filter(_has_letter("text"))
    predictions = nest_row(docs, found=filters.identify("text"))
    is_target_language = col("found.lang_pred").isin(
        filters.languages if wanted is None else wanted
    )
    return unnest_row(
        predictions.filter(is_target_language & (col("found.score") >= min_score))
    )


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _ngram_blocks(text: bytes) -> Iterator[np.ndarray]:
    """Yield blocks of n-grams as 32-bit integers. Only an n-gram's first and last byte may be a word boundary."""
    padded = (
        b" "
        + text.decode(errors="replace").lower().encode().translate(_NORMALIZATION_TABLE)
        + b"  "
    )
    all_windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    for start in range(0, len(all_windows), BLOCK_BYTES):
        windows = all_windows[start : start + BLOCK_BYTES].copy()
        in_word = np.frombuffer(padded, np.uint8, len(windows) + 1, start + 1) != _SPACE
        yield np.concatenate(
            [windows[in_word[:-1]] & 0xFFFFFF, windows[in_word[:-1] & in_word[1:]]]
        )


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the slot indices of the n-grams, one row per hash function."""
    return (_HASH_MULTIPLIERS[:, None] * ngrams) >> np.uint32(33 - n_slots.bit_length())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, one block of text at a time."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in _ngram_blocks(b" ".join(texts.to_pylist())):
                ngrams, counts = np.unique(block, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams.astype(np.int64),
                        "n": counts,
                    }
                )
