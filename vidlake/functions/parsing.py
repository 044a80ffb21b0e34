"""Column expressions for parsing individual lines of CSV and JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    explode,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# Matches a field and its trailing comma. Possessive quantifiers avoid a stack overflow on long quoted fields.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def prevent_inlining(expression: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into downstream filters and projections.

    Predicate pushdown inlines a projection's expressions into the filter, but never does so
    through a generator.
    """
    return explode(array(expression))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces, tabs and carriage returns."""
    return line.rlike(r"\A[ \t\r]*\z")


def parse_csv_line(line: Column) -> Column:
    """Split a line into fields per RFC 4180, ignoring a trailing carriage return.

    Spark's CSV reader pads or truncates records to fit the schema. This preserves the actual field
    count, so lines with missing or extra fields can be distinguished from lines with empty fields.
    """
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name, distinguishing 64-bit integers from other numbers."""
    spark_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return create_map(*[lit(name) for pair in _JSON_TYPES.items() for name in pair])[
        spark_type
    ]


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
