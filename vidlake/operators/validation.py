"""Validate rows against a rule set. Splitting them into valid and rejected rows requires no shuffle."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, when

from vidlake.functions.rules import Rules


def passes_rules(rules: Rules) -> Column:
    """Return a non-null boolean column that is true if the row passes every rule."""
    return reduce(operator.and_, rules.values()).eqNullSafe(True)


def failed_rules(rules: Rules) -> Column:
    """Return the names of the rules that a row fails, comma-separated in alphabetical order."""
    return concat_ws(
        ",", *[when(~rules[name].eqNullSafe(True), name) for name in sorted(rules)]
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(reduce(operator.and_, rules.values()))


def filter_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return exactly the rows that ``filter_valid_rows`` drops, with the reasons in ``failed_rules``."""
    return df.filter(~passes_rules(rules)).withColumn(
        "failed_rules", failed_rules(rules)
    )


def count_failures(df: DataFrame, rules: Rules, keys: Sequence[str]) -> DataFrame:
    """Return the total (``n_rows``) and failed (``n_failed``) row counts per key and ``rule``."""
    failure_aggs = [
        count_if(~rule.eqNullSafe(True)).alias(name) for name, rule in rules.items()
    ]
    counts = df.groupBy(*keys).agg(count("*").alias("n_rows"), *failure_aggs)
    rule_counts = counts.unpivot([*keys, "n_rows"], list(rules), "rule", "n_failed")
    return rule_counts.select(*keys, "rule", "n_rows", "n_failed")
