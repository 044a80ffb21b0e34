"""Column expressions for video tags and user categories. String comparisons are always exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    split,
    when,
)

TAG_SEPARATOR = ","
CATEGORY_SEPARATOR = ";"


def join_tags(tags: Column) -> Column:
    """Join an array's non-null tags with commas; return null for a null array."""
    return array_join(tags, TAG_SEPARATOR)


def split_categories(categories: Column) -> Column:
    """Split a user's ``categories`` string into distinct, non-empty interests, without trimming."""
    tokens = split(coalesce(categories, lit("")), CATEGORY_SEPARATOR)
    return array_distinct(array_remove(tokens, ""))


def category_pieces(categories: Column) -> Column:
    """Return distinct tokens for substring matching against tags, or an empty array for null or empty input.

    An empty token, as in ``art;``, is kept and matches every string.
    """
    return when(
        categories != "", array_distinct(split(categories, CATEGORY_SEPARATOR))
    ).otherwise(array())
