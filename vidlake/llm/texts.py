"""Helpers for building Arrow UDFs over text and processing long texts in blocks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 1 << 20

_WHITESPACE = re.compile(rb"\s")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF, converting one input row at a time to Python objects."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return make_batch_udf(apply, return_type)


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap an expensive function on Arrow arrays as a UDF, avoiding repeated evaluation.

    Marking the UDF nondeterministic stops the optimizer from inlining it into every filter on its result.
    """
    return arrow_udf(func, return_type).asNondeterministic()


def words(text: bytes) -> Iterator[bytes]:
    """Lazily split text on ASCII whitespace without materializing all words at once."""
    return chain.from_iterable(block.split() for block in _blocks(text))


def _blocks(text: bytes) -> Iterator[bytes]:
    start = 0
    while delimiter := _WHITESPACE.search(text, start + BLOCK_BYTES):
        yield text[start : delimiter.start()]
        start = delimiter.end()
    yield text[start:]
