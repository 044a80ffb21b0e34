"""Deduplicate lines across documents using only built-in DataFrame functions.

Only hashes are sorted. The result is a run-length encoded bitmap per document, which can be
stored in place of the deduplicated corpus and applied to the texts at read time.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_set,
    first,
    flatten,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from vidlake.llm.rows import unnest_row, nest_row
from vidlake.operators.joins import skew_join
from vidlake.workspace import (
    checkpoint_and_count,
    checkpoint_lookup_table,
    get_shuffle_partitions,
)

MIN_KEY_LENGTH = 10
SAMPLES_PER_PARTITION = 100
HOT_LINE_SAMPLE_THRESHOLD = 10

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return every row with its deduplicated ``text``, its original ``n_lines``, and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with leading and trailing ASCII whitespace
    stripped and A-Z lowercased. A line whose key has at least ``min_key_length`` characters is kept only in
    the document with the smallest id that contains it. Repeats within that document are kept.

    A null or empty text counts as one empty line and is returned as an empty string. Rows that share an id
    count as one document and are never deduplicated against each other. The same applies to all rows with a
    null id, which sort last. Empty input produces empty output.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_key_length))


def build_keep_bitmaps(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return ``doc_id, text_hash, keep`` for each distinct document with a line long enough to deduplicate.

    ``keep`` lists the runs of set bits as the zero-based ``start`` and exclusive ``end`` of the lines to
    keep. The last run has a null ``end`` and extends to the end of the text.
    """
    occurrences, n_occurrences = checkpoint_and_count(
        _line_occurrences(docs, min_key_length)
    )
    # Salt hot lines by document, and heavily duplicated rows by partition id, to avoid skewed range partitions.
    salted = skew_join(
        occurrences,
        _find_hot_lines(occurrences, n_occurrences),
        _LINE_HASH_COLUMNS,
        "left",
    ).withColumn(
        "slice",
        when(col("is_common"), F.hash("doc_id", "text_hash", spark_partition_id())),
    )
    line_window = Window.partitionBy(*_LINE_HASH_COLUMNS, "slice").orderBy(
        asc_nulls_last("doc_id"), "position"
    )
    first_in_window = first("doc_id").over(
        line_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    canonical_doc_id = when(col("is_common"), col("first_doc_id")).otherwise(
        first_in_window
    )
    return (
        salted.repartitionByRange(*_LINE_HASH_COLUMNS, "slice")
        .withColumn(
            "dropped",
            when(~col("doc_id").eqNullSafe(canonical_doc_id), col("position")),
        )
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set("dropped")).alias("dropped"))
        .select("doc_id", "text_hash", _set_bit_runs(col("dropped")).alias("keep"))
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text's lines by its bitmap and add ``n_lines, n_dropped``. Texts with no bitmap keep all lines."""
    rows = nest_row(
        docs, document=struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    lookup = bitmaps.select(struct("doc_id", "text_hash").alias("document"), "keep")
    lines, n_lines = col("lines"), size("lines")

    def slice_lines(run: Column) -> Column:
        return F.slice(
            lines, run["start"] + 1, coalesce(run["end"], n_lines) - run["start"]
        )

    deduplicated = (
        skew_join(rows, lookup, ["document"], "left")
        .withColumn("lines", _split_lines(col("row.text")))
        .withColumn("kept", coalesce(flatten(transform("keep", slice_lines)), lines))
    )
    return unnest_row(
        deduplicated,
        text=array_join("kept", "\n"),
        n_lines=n_lines.cast("bigint"),
        n_dropped=(n_lines - size("kept")).cast("bigint"),
    )


def _line_occurrences(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Return the document, position and 128-bit key hash of each line that meets ``min_key_length``."""
    lines = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text").select(
        "doc_id",
        "text_hash",
        posexplode(_split_lines(col("text"))).alias("position", "line"),
    )
    stripped = btrim("line", lit(string.whitespace))
    return (
        lines.filter(length(substring(stripped, 1, min_key_length)) == min_key_length)
        .withColumn(
            "key", translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
        )
        .withColumns(
            {
                name: xxhash64(lit(seed), "key")
                for seed, name in enumerate(_LINE_HASH_COLUMNS)
            }
        )
        .drop("line", "key")
    )


def _find_hot_lines(occurrences: DataFrame, n_occurrences: int) -> DataFrame:
    """Find lines frequent enough to fill a tenth of a partition, each with the first document that contains it.

    Sampling only identifies the hot keys; ``first_doc_id`` is computed exactly, from all occurrences.
    """
    fraction = (
        SAMPLES_PER_PARTITION
        * get_shuffle_partitions(occurrences.sparkSession)
        / max(n_occurrences, 1)
    )
    sample_counts = (
        occurrences.sample(min(fraction, 1.0), seed=0)
        .groupBy(*_LINE_HASH_COLUMNS)
        .count()
    )
    hot_keys = checkpoint_lookup_table(
        sample_counts.filter(col("count") >= HOT_LINE_SAMPLE_THRESHOLD).drop("count")
    )
    by_line = skew_join(occurrences, hot_keys, _LINE_HASH_COLUMNS, "left_semi").groupBy(
        *_LINE_HASH_COLUMNS
    )
    return checkpoint_lookup_table(
        by_line.agg(F.min("doc_id").alias("first_doc_id"), lit(True).alias("is_common"))
    )


def _set_bit_runs(dropped_positions: Column) -> Column:
    """Convert the sorted positions of cleared bits into the runs of set bits around them."""
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        dropped_positions,
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), next_pos.alias("end")
        ),
    )
    return F.filter(runs, lambda run: ~run["start"].eqNullSafe(run["end"]))


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")
