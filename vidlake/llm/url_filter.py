"""URL allowlists and blocklists, matched on hashed lookup expressions.

A *lookup expression* is a host suffix followed by a path prefix, such as ``example.com/en/``. Each URL is
exploded into its expressions, which are equi-joined to the rules on a prefix of their SHA-256 digests.
Matches are then verified against the full digest, and the most specific rule takes precedence.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    flatten,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from vidlake.llm.rows import unnest_row, nest_row
from vidlake.operators.joins import skew_join
from vidlake.workspace import (
    broadcast_if_small,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
    estimate_row_bytes,
)

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules. Read large lists from storage instead."""
    schema = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def url_host(url: Column) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    keep: Sequence[str] = ("url",),
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns along with the ``host, path, rule, verdict`` for its ``url``.

    ``rules`` has ``verdict, host, path``. A rule matches its host and all subdomains if the URL's path
    starts with the rule's path. The longest rule takes precedence; ties go to the longer host, then to
    block rules. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path, and matches no rule. Duplicate rows
    are preserved, and empty input gives an empty result. Rules without a verdict or host are ignored. A
    rule without a path matches every path, and one whose path lacks the leading slash never matches.
    ``prefix_bytes`` (1 to 7) only affects performance, not the result.
    """
    rules, rule_stats = _hash_rules(rules, prefix_bytes)
    return _apply_url_rules(pages, rules, rule_stats, keep, default, prefix_bytes)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Drop rows whose ``url`` would be blocked by ``classify_urls``, leaving the others unchanged.

    A URL's longest lookup expression, its *scope*, contains all the others and so determines its verdict. Each
    scope is classified once, and the pages are shuffled only if there are too many blocked scopes to broadcast.
    """
    rules, rule_stats = _hash_rules(rules, PREFIX_BYTES)
    url = col("url")
    expressions = _lookup_expressions(
        url_host(url),
        url_path(url),
        rule_stats["label_counts"],
        rule_stats["path_lengths"],
    )
    scope = concat_ws("", lit("://"), try_element_at(expressions, lit(-1)))
    classified = _apply_url_rules(
        pages.select(scope.alias("url")).distinct(),
        rules,
        rule_stats,
        ["url"],
        default,
        PREFIX_BYTES,
    )
    blocked_scopes = checkpoint_lookup_table(
        classified.filter(col("verdict") == BLOCK).select(url.alias("scope"))
    )
    return unnest_row(
        skew_join(nest_row(pages, scope=scope), blocked_scopes, ["scope"], "left_anti")
    )


def _apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    rule_stats: dict,
    keep: Sequence[str],
    default: str,
    prefix_bytes: int,
) -> DataFrame:
    """Classify URLs as described in ``classify_urls``, using the rules and statistics from ``_hash_rules``."""
    # Count duplicate rows per input partition to avoid skew from shuffling them all to one task.
    parsed = pages.select(
        struct(*keep).alias("row"),
        spark_partition_id().alias("split"),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    expressions = _lookup_expressions(
        col("host"), col("path"), rule_stats["label_counts"], rule_stats["path_lengths"]
    )
    # The null sentinel matches no rule, so it appears exactly once per input row after the join.
    probes = (
        parsed.withColumn(
            "expression", explode(array_prepend(expressions, lit(None).cast("string")))
        )
        .withColumn("digest", sha2("expression", 256))
        .withColumn("prefix", _hash_prefix(col("digest"), prefix_bytes))
    )
    verified_match = when(col("digest") == col("rule_digest"), col("ruling"))
    classified = (
        skew_join(probes, rules, ["prefix"], "left")
        .groupBy(*parsed.columns)
        .agg(
            F.max(verified_match).alias("ruling"),
            count_if(isnull("digest")).alias("copies"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    verdict = coalesce("ruling.verdict", lit(default))
    return unnest_row(
        classified,
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=verdict,
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> tuple[DataFrame, dict]:
    """Hash the rules for the join, and collect their distinct host label counts and path lengths.

    ``ruling`` sorts by precedence. The lists stay small: n distinct lengths require about n^2/2 bytes of rules.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    ranked_rule = struct(
        length(rule),
        length(host),
        col("verdict") == BLOCK,
        rule.alias("rule"),
        "verdict",
    )
    is_valid = host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    hashed = rules.filter(isnotnull("verdict") & is_valid).select(
        _hash_prefix(sha2(rule, 256), prefix_bytes).alias("prefix"),
        sha2(rule, 256).alias("rule_digest"),
        ranked_rule.alias("ruling"),
        F.size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    )
    hashed, rule_stats = checkpoint_with_metrics(
        hashed.distinct(),
        label_counts=collect_set("n_labels"),
        path_lengths=collect_set("path_length"),
        n_bytes=F.sum(estimate_row_bytes(hashed)),
    )
    return (
        broadcast_if_small(
            hashed.drop("n_labels", "path_length"), rule_stats["n_bytes"] or 0
        ),
        rule_stats,
    )


def _lookup_expressions(
    host: Column, path: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Return all host suffix and path prefix combinations, limited to the sizes used by the rules, longest last."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(
            lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    labels = split(host, r"\.")
    suffixes = transform(
        filter_sizes(label_counts, F.size(labels)),
        lambda n: array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = transform(
        filter_sizes(path_lengths, length(path)), lambda n: left(path, n)
    )
    return flatten(
        transform(
            suffixes,
            lambda suffix: transform(prefixes, lambda prefix: concat(suffix, prefix)),
        )
    )


def _hash_prefix(hex_digest: Column, n_bytes: int) -> Column:
    return conv(substring(hex_digest, 1, 2 * n_bytes), 16, 10).cast("bigint")


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
