"""Detect and remove benchmark passages in training documents.

Documents are scanned with a suffix automaton of the benchmark items, without a shuffle. A benchmark too
large for one automaton is split into parts. A Bloom filter of their word n-grams then selects candidate
documents, only those are scanned for the parts after the first, and the matches are joined back. The
corpus is therefore read at most twice, regardless of benchmark size.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from vidlake.llm.rows import document_key, unnest_row, nest_row
from vidlake.llm.suffix_automaton import SuffixAutomaton, add_span
from vidlake.llm.texts import make_row_udf, encode_utf8, words
from vidlake.llm.window_screen import build_bloom_filter
from vidlake.operators.joins import skew_join
from vidlake.workspace import (
    FIELD_BYTES,
    checkpointed,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
)

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_SCAN_RESULT_SCHEMA = (
    f"n_words BIGINT, spans {_SPANS_TYPE}, item_ids ARRAY<STRING>, cut_text BINARY"
)


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes overlap with a ``benchmark`` DataFrame of ``item_id, text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A document's word
    is *matched* if it is part of a sequence of ``window`` words shared with an item, or of a full match of a
    shorter item. A document is contaminated if at least one word, and at least ``max_percent`` of them, match.

    Null and empty texts have no words: such documents are clean, and such items are ignored. Items with a
    null id still match but are not listed. Items that share an id are listed once. Rows are evaluated
    independently, so duplicates get the same result. With an empty benchmark all documents are clean, and
    empty input produces empty output.

    Each automaton indexes about ``part_bytes`` of item text and needs 100 times that much task memory.
    The Bloom filter for a multi-part benchmark uses ``screen_bytes`` and stays selective for twice that much
    item text. Both settings affect only performance, never the result.
    """

    benchmark: DataFrame
    window: int = 13
    max_percent: float = 5
    part_bytes: int = 4 << 20
    screen_bytes: int = 32 << 20

    def report(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words, n_hit, spans, item_ids, contaminated`` to every row.

        ``spans`` holds the zero-based ``start`` and exclusive ``end`` of each run of matched words.
        ``item_ids`` holds the ids of the matched items, as sorted strings.
        """
        scanned = self._scanned(docs, cut=False)
        report_columns = ("n_words", "n_hit", "spans", "item_ids", "contaminated")
        return unnest_row(scanned, **{name: col(name) for name in report_columns})

    def clean(
        self,
        docs: DataFrame,
        derived: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> DataFrame:
        """Drop contaminated rows and remove matched spans from the rest. Rows without matches are unchanged.

        ``derived`` maps columns derived from the text, such as its length, to functions that recompute them.
        """
        uncontaminated = self._scanned(docs, cut=True).filter(~col("contaminated"))
        cleaned = col("cut_text").cast("string")
        row = col("row")
        recomputed = {
            name: when(cleaned.isNull(), row[name]).otherwise(
                recompute(cleaned).cast(docs.schema[name].dataType)
            )
            for name, recompute in (derived or {}).items()
        }
        return unnest_row(
            uncontaminated, text=coalesce(cleaned, row["text"]), **recomputed
        )

    def _scanned(self, docs: DataFrame, cut: bool) -> DataFrame:
        """Scan all documents against the first benchmark part and merge in matches from any remaining parts."""
        items, n_parts = self._parts()
        if n_parts == 1:
            rows = nest_row(
                docs,
                known_spans=array().cast(_SPANS_TYPE),
                known_items=array().cast("array<string>"),
            )
        else:
            known_matches = self._hits_of_further_parts(docs, items, n_parts)
            rows = skew_join(
                nest_row(docs, document=document_key()),
                known_matches,
                ["document"],
                "left",
            )
        n_hit = aggregate(
            "spans",
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        meets_threshold = 100 * col("n_hit") >= self.max_percent * col("n_words")
        return (
            rows.withColumn(
                "found",
                _scan(
                    self._automaton(items, 0), col("row.text"), col("known_spans"), cut
                ),
            )
            .select("row", "known_items", "found.*")
            .withColumn(
                "item_ids",
                sort_array(array_union("item_ids", coalesce("known_items", array()))),
            )
            .withColumn("n_hit", n_hit)
            .withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
        )

    def _hits_of_further_parts(
        self, docs: DataFrame, items: DataFrame, n_parts: int
    ) -> DataFrame:
        """Return ``known_spans`` and ``known_items`` for each ``document`` that matches a part after the first."""
        bloom = build_bloom_filter(
            items.filter(col("part") > 0),
            _normalized_words,
            self.window,
            self.screen_bytes,
        )
        candidates = checkpointed(
            docs.select(document_key().alias("document"), "text").filter(
                bloom.suspects("text")
            )
        )

        def scan_part(part: int) -> DataFrame:
            result = _scan(
                self._automaton(items, part),
                col("text"),
                array().cast(_SPANS_TYPE),
                cut=False,
            )
            return checkpointed(
                candidates.select("document", result.alias("found")).filter(
                    size("found.spans") > 0
                )
            )

        by_document = reduce(
            DataFrame.union, map(scan_part, range(1, n_parts))
        ).groupBy("document")
        spans, item_ids = (
            flatten(collect_set(f"found.{name}")) for name in ("spans", "item_ids")
        )
        return checkpoint_lookup_table(
            by_document.agg(spans.alias("known_spans"), item_ids.alias("known_items"))
        )

    def _parts(self) -> tuple[DataFrame, int]:
        """Deduplicate the items and hash each to a ``part``. Return them with the part count, which is at least 1."""
        items = self.benchmark.select(
            col("item_id").cast("string"), encode_utf8("text").alias("text")
        ).distinct()
        items, metrics = checkpoint_with_metrics(
            items, n_bytes=F.sum(octet_length("text") + FIELD_BYTES)
        )
        n_parts = (metrics["n_bytes"] or 0) // self.part_bytes + 1
        return (
            items.withColumn("part", pmod(xxhash64("item_id", "text"), lit(n_parts))),
            n_parts,
        )

    def _automaton(self, items: DataFrame, part: int) -> SuffixAutomaton:
        rows = items.filter(col("part") == part).select("item_id", "text").collect()
        return SuffixAutomaton(
            [(item_id, list(_normalized_words(bytes(text)))) for item_id, text in rows],
            self.window,
        )


def _normalized_words(text: bytes) -> Iterator[bytes]:
    return words(text.translate(_NORMALIZATION_TABLE))


def _scan(
    automaton: SuffixAutomaton, text: Column, known_spans: Column, cut: bool
) -> Column:
    """Return a struct of the automaton's matches in a text. ``cut_text`` is null unless spans were removed."""

    def scan_text(data: bytes, prior_spans: list[dict] | None) -> tuple:
        normalized = data.translate(_NORMALIZATION_TABLE)
        n_words, matches, item_ids = automaton.scan(words(normalized))
        matches += [(span["start"], span["end"]) for span in prior_spans or ()]
        spans: list[tuple[int, int]] = []
        for start, end in sorted(matches, key=lambda span: span[1]):
            add_span(spans, start, end)
        return (
            n_words,
            spans,
            list(item_ids - {None}),
            _remove_spans(spans, data, normalized) if cut and spans else None,
        )

    return make_row_udf(scan_text, _SCAN_RESULT_SCHEMA)(encode_utf8(text), known_spans)


def _remove_spans(
    spans: list[tuple[int, int]], text: bytes, normalized: bytes
) -> bytes:
    """Remove word spans from ``text``. Words must have the same byte offsets in ``normalized``."""
    word_matches = re.finditer(rb"[^ ]+", normalized)
    segments, offset, n_consumed = [], 0, 0
    for start, end in spans:
        first_word = next(islice(word_matches, start - n_consumed, None))
        last_word = (
            next(islice(word_matches, end - start - 2, None))
            if end - start > 1
            else first_word
        )
        segments.append(text[offset : first_word.start()])
        offset, n_consumed = last_word.end(), end
    return b"".join([*segments, text[offset:]])
