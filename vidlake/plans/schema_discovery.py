"""Profile the schema of landed files without relying on a declared schema.

Spark's schema inference returns one merged type per column. These profiles count values by type instead,
which identifies the file and the number of values that caused a numeric column to be inferred as a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    try_variant_get,
    when,
)

from vidlake.functions.numbers import is_decimal, parse_integer
from vidlake.functions.parsing import parse_csv_line, is_blank, json_type
from vidlake.sources.csv_files import csv_records, read_csv
from vidlake.sources.json_files import envelope_children, json_objects
from vidlake.sources.lines import Files, number_lines, read_lines
from vidlake.sources.replay import restore_recorded_files
from vidlake.workspace import map_concurrently


def read_inferred(spark: SparkSession, files: str) -> DataFrame:
    """Read files with schema inference: CSV with a header if the pattern ends in ``.csv``, else JSON Lines."""
    return (
        read_csv(spark, files, infer_types=True)
        if files.endswith(".csv")
        else spark.read.json(files)
    )


def profile_csv_files(spark: SparkSession, files: Files) -> DataFrame:
    """Infer the column types of each CSV file, using only records whose field count matches the header."""
    lines_df = number_lines(read_lines(spark, files))
    join_keys = ["file_name", "width", "index"]
    line, value = col("line"), col("value")
    header_lines_df = lines_df.filter((col("line_no") == 1) & ~is_blank(line))
    headers_df = _explode_fields(
        header_lines_df.withColumn("fields", parse_csv_line(line)), "column_name"
    )
    counts_df = (
        _explode_fields(csv_records(lines_df), "value")
        .filter(value != "")
        .groupBy(join_keys)
        .agg(
            count("*").alias("n_values"),
            count_if(~is_decimal(value)).alias("n_text"),
            count(parse_integer(value)).alias("n_integers"),
        )
    )
    inferred_type = (
        when((col("n_values") == 0) | (col("n_text") > 0), "string")
        .when(col("n_integers") == col("n_values"), "bigint")
        .otherwise("double")
    )
    return (
        headers_df.join(counts_df, join_keys, "left")
        .fillna(0)
        .withColumns({"position": col("index") + 1, "inferred_type": inferred_type})
        .select(
            "file_name",
            "position",
            "column_name",
            "inferred_type",
            "n_values",
            "n_text",
        )
    )


def profile_event_files(spark: SparkSession, files: Files) -> DataFrame:
    """Count each key and JSON type in event files, for both top-level objects and envelope children."""
    line_and_children = concat(array("object"), coalesce(envelope_children(), array()))
    field_map = try_variant_get("element", "$", "map<string, variant>")
    return (
        json_objects(read_lines(spark, files))
        .select(posexplode(line_and_children).alias("index", "element"))
        .select(
            when(col("index") == 0, "line").otherwise("child").alias("level"),
            explode(field_map).alias("field", "value"),
        )
        .groupBy("level", "field", json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("n_objects"))
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every recorded user and video file."""

    def profile_entity(entity: str) -> DataFrame:
        profile_df = profile_csv_files(
            spark, restore_recorded_files(spark, data_dir, entity)
        )
        return profile_df.select(lit(entity).alias("entity"), "*")

    users_df, videos_df = map_concurrently(spark, profile_entity, ["users", "videos"])
    return users_df.unionByName(videos_df)


def infer_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types of the recorded event files to detect schema drift and type mismatches."""
    return profile_event_files(spark, restore_recorded_files(spark, data_dir, "events"))


def _explode_fields(df: DataFrame, output_col: str) -> DataFrame:
    return df.select(
        "file_name",
        size("fields").alias("width"),
        posexplode("fields").alias("index", output_col),
    )
