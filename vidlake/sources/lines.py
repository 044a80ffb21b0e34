"""Read source text files line by line, tracking each line's position in its file.

A source file is normally a single plain file. One that is too large for a single writer can be chunked:
a directory ``file_name=<name>`` with a subdirectory ``from_line=<n>`` per chunk, each holding one text file.
Both layouts match the same glob patterns and are read the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    unix_seconds,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from vidlake.sources.storage import Storage, escape_glob
from vidlake.sources.tables import create_empty_df
from vidlake.workspace import checkpoint_lookup_table

# A glob pattern, or a list of exact paths.
Files = str | Sequence[str]

_LINES_SCHEMA = "path STRING, split_start BIGINT, line STRING"
_CHUNK_PATH_PATTERN = r"/file_name=([^/]+)/from_line=(-?[0-9]+)/[^/]+\z"
# Split on line feeds only; carriage returns are handled by the parsers.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, files: Files) -> DataFrame:
    """Read files as ``path, split_start, line``. Raise ``FileNotFoundError`` if a glob pattern matches nothing."""
    paths = Storage(spark).glob(files) if isinstance(files, str) else files
    if not paths:
        if isinstance(files, str):
            raise FileNotFoundError(f"no file matches {files}")
        return create_empty_df(spark, _LINES_SCHEMA)
    return _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text([escape_glob(path) for path in paths])
    )


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes each path once, regardless of file age.

    By default Spark silently skips files over a week older than the newest, such as backfills and late arrivals.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def stream_lines(
    spark: SparkSession, pattern: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from files matching a glob pattern, with each file's ``modified`` time in epoch seconds."""
    modified_at = unix_seconds("_metadata.file_modification_time").alias("modified")
    return _with_file_metadata(
        create_file_stream_reader(spark, max_batch_bytes)
        .options(**_TEXT_OPTIONS)
        .text(pattern),
        modified_at,
    )


def delivery_path() -> Column:
    """Return the source file URI for a line's ``path``, or the directory URI if the file is chunked."""
    return regexp_replace("path", _CHUNK_PATH_PATTERN, "/file_name=$1")


def file_name() -> Column:
    """Extract the source file name from a line's ``path``."""
    path = col("path")
    chunked_file_name = _percent_decode(
        _percent_decode(regexp_extract(path, _CHUNK_PATH_PATTERN, 1))
    )
    return when(path.rlike(_CHUNK_PATH_PATTERN), chunked_file_name).otherwise(
        _percent_decode(substring_index(path, "/", -1))
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and a 1-based ``line_no``. The input must come directly from a reader.

    Large files are read in parallel splits. The first pass counts the lines in each split, and the second
    adds the split's offset to each line's position within it, which avoids sorting the text itself.
    """
    split_keys = ["path", "split_start"]
    indexed_df = lines_df.withColumn("row_id", monotonically_increasing_id())
    split_offset = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("split_start")
    ) - col("n_lines")
    splits_df = checkpoint_lookup_table(
        indexed_df.groupBy(split_keys)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n_lines"))
        .withColumns(
            {"file_name": file_name(), "first_line": _chunk_start_line() + split_offset}
        )
    )
    index_in_split = col("row_id") - col("first_row_id")
    line_no = when(
        index_in_split.between(0, col("n_lines") - 1),
        col("first_line") + index_in_split,
    ).otherwise(
        raise_error(
            concat(lit("the splits of this file changed between two reads: "), "path")
        )
    )
    return indexed_df.join(splits_df, split_keys, "left").select(
        "path",
        "file_name",
        line_no.alias("line_no"),
        *lines_df.drop(*split_keys).columns,
    )


def with_file_name(lines_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and a null ``line_no``, avoiding the extra pass of ``number_lines``."""
    return lines_df.select(
        "path",
        file_name().alias("file_name"),
        lit(None).cast("bigint").alias("line_no"),
        "line",
    )


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file in a single pass. The input must come directly from a reader."""
    row_number = F.row_number().over(
        Window.partitionBy("path", "split_start").orderBy("row_id")
    )
    numbered_df = lines_df.withColumn(
        "row_id", monotonically_increasing_id()
    ).withColumn("place", row_number)
    return numbered_df.filter(
        (col("place") > 1) | (col("split_start") > 0) | (_chunk_start_line() != 1)
    ).select(lines_df.columns)


def _chunk_start_line() -> Column:
    return coalesce(
        regexp_extract("path", _CHUNK_PATH_PATTERN, 2).try_cast("bigint"), lit(1)
    )


def _with_file_metadata(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
        *extra_cols,
    )


def _percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, a plus sign is literal."""
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
