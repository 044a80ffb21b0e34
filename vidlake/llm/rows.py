"""Helpers for building document keys and passing input columns through operators without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, shiftrightunsigned, struct, xxhash64


def document_key() -> Column:
    """Build a non-null key from the document id and text hash. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("is_unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash columns to a uniform value strictly between 0 and 1. Unlike ``rand``, it is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the given columns at the top level."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``nest_row`` and add the given columns, replacing existing columns of the same name."""
    temp_name = "_" * (1 + max(map(len, df.schema["row"].dataType.names)))
    added = struct(*(column.alias(name) for name, column in columns.items())).alias(
        temp_name
    )
    return (
        df.select("row.*", added)
        .withColumns({name: col(temp_name)[name] for name in columns})
        .drop(temp_name)
    )


def with_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    nested = nest_row(df, record=record)
    return unnest_row(
        nested,
        **{
            name: col("record")[name] for name in nested.schema["record"].dataType.names
        },
    )
