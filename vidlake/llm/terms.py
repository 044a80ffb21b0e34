"""Count words and stems in texts, and select discriminative terms for a document class.

A *term* is matched against normalized text: lowercased, with spaces around every word. Terms start with a
space. A term with a trailing space matches a whole word or phrase; otherwise it matches a word prefix (stem).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    split,
    substring,
    when,
)

from vidlake.llm.texts import make_batch_udf
from vidlake.workspace import checkpoint_with_metrics

STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 64


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 before term matching."""
    return make_valid_utf8(coalesce(text, lit("")))


def plain_form(texts: pa.Array) -> pa.Array:
    """Normalize texts: lowercase, replace non-alphanumeric runs with a space, and pad both ends with a space."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ][^\pL\pM\pN]*", " "
    )
    return pc.binary_join_element_wise(" ", normalized.cast(pa.string()), " ", "")


def count_terms(
    texts: pa.Array, terms: Sequence[str]
) -> Iterator[tuple[int, Counter[int]]]:
    """Yield each text's approximate word count and its term frequencies, keyed by index in ``terms``."""
    automaton = ahocorasick.Automaton()
    for index, term in enumerate(terms):
        automaton.add_word(term, index)
    automaton.make_automaton()
    for value in plain_form(texts):
        text = value.as_py()
        yield text.count(" ") - 1, Counter(
            map(itemgetter(1), automaton.iter(text)) if terms else ()
        )


def select_discriminative_terms(
    examples: DataFrame, min_llr: float, min_lift: float, limit: int
) -> list[str]:
    """Return up to ``limit`` terms that predict ``is_positive``, ranked by descending log-likelihood ratio (LLR).

    A term must be at least ``min_lift`` times as frequent in positive examples as in negative ones, and
    its LLR against equal frequency must be at least ``min_llr``. In positive examples, a word is counted
    once per distinct preceding word, so duplicate texts and shared passages do not inflate its score. When
    one term is a prefix of another, only the higher-scoring term is kept, with ties going to the longer one.
    """
    counts, totals = checkpoint_with_metrics(
        _count_words_by_class(examples),
        positive=F.sum("positive"),
        negative=F.sum("negative"),
    )
    if not totals["positive"] or not totals["negative"]:
        return []
    padded_word = concat(lit(" "), "word", lit(" "))
    candidate_terms = array_distinct(
        array(
            padded_word,
            *(substring(padded_word, 1, 1 + length) for length in STEM_LENGTHS),
        )
    )
    positive = col("positive")
    negative = col("negative")

    def class_llr(label: str) -> Column:
        expected = (positive + negative) * (
            totals[label] / (totals["positive"] + totals["negative"])
        )
        return coalesce(col(label) * log(col(label) / expected), lit(0.0))

    top_terms = (
        counts.withColumn("term", explode(candidate_terms))
        .groupBy("term")
        .agg(F.sum(positive).alias("positive"), F.sum(negative).alias("negative"))
        .filter(
            positive / totals["positive"] >= min_lift * negative / totals["negative"]
        )
        .select(
            "term", (class_llr("positive") + class_llr("negative")).alias("evidence")
        )
        .filter(col("evidence") >= min_llr)
        .orderBy(desc("evidence"), desc(F.length("term")), "term")
        .limit(limit)
    )
    selected: list[str] = []
    for term, _ in top_terms.collect():
        if not any(
            term.startswith(other) or other.startswith(term) for other in selected
        ):
            selected.append(term)
    return selected


def _count_words_by_class(examples: DataFrame) -> DataFrame:
    """Count each ``word``'s distinct contexts in ``positive`` examples and its occurrences in ``negative`` ones."""
    normalized = make_batch_udf(plain_form, "STRING")(sanitize_text("text"))
    context = when(col("is_positive"), F.hash(get("words", col("position") - 1))).alias(
        "context"
    )
    return (
        examples.select("is_positive", split(normalized, " ").alias("words"))
        .select("*", posexplode("words").alias("position", "word"))
        .filter(F.length("word").between(1, MAX_WORD_LENGTH))
        .groupBy("word", context)
        .agg(count_if(~col("is_positive")).alias("negative"))
        .groupBy("word")
        .agg(count("context").alias("positive"), F.sum("negative").alias("negative"))
    )
