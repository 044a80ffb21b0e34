"""Upsample and downsample the documents of each source to match target mixture proportions.

Each source is first repeated for as many full epochs as its target allows. The remaining budget is filled
by weighted sampling without replacement: each document gets an exponentially distributed key divided by
its quality, and documents are selected in key order until their cumulative size reaches the budget. See
Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006).

Sampling reduces to one cutoff key per source, so the texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    try_divide,
    when,
)

from vidlake.llm.rows import hash_to_uniform, unnest_row, nest_row
from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import with_row_number
from vidlake.workspace import (
    checkpointed,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

MIN_QUALITY = 1e-6


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def prose_quality(text: Column) -> Column:
    """Score text from 0 to 1, penalizing capitals, digits and symbols. A one-sixth share roughly halves the score."""
    n_penalized = length(regexp_replace(text, r"[^\x21-\x60\x7B-\x7E]+", ""))
    return F.pow(1 - try_divide(n_penalized, length(text)), 4)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights from ``cycle`` round-robin in source order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_unnamed", isnull("source"))
    )
    cycle_index = pmod(col("position") - 1, lit(len(cycle))).cast("int")
    weight = get(lit([float(value) for value in cycle]), cycle_index)
    return with_row_number(sources, [], ["is_unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """Resamples documents by ``source`` according to ``weights``, a table of ``source, weight``.

    The total budget, ``total_share`` times the corpus size, is allocated to sources by weight. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    Each source ends up within half a document of its target. ``size`` and ``quality`` map the text column
    to a number, but may reference other columns instead. The result is deterministic for a given ``seed``
    and input, regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight, or of size 0, get no
    budget. Null sizes count as 0, and documents with null or non-positive quality are sampled last. Rows
    with the same id and text share a sampling key; if the cutoff falls on that key, only as many as fit
    are selected, ordered by their remaining columns. Empty input produces empty output.
    """

    weights: DataFrame
    total_share: float = 1.0
    max_epochs: int = 3
    size: Callable[[Column], Column] = word_count
    quality: Callable[[Column], Column] = prose_quality
    seed: int = 0

    def decisions(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies`` for every row."""
        draws = self._draws(docs)
        return _with_copy_counts(draws, self._plan(draws), col("size")).select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the input rows unchanged, each repeated according to its ``copies`` in ``decisions``."""
        keyed = nest_row(docs, origin=_null_safe_source_key(), key=self._key())
        other_columns = col("row").dropFields("text")
        with_copies = _with_copy_counts(
            keyed, self._plan(self._draws(docs)), to_json(other_columns)
        )
        return unnest_row(
            with_copies.withColumn("copy", explode(array_repeat(lit(0), "copies")))
        )

    def _key(self) -> Column:
        quality = nanvl(self.quality(col("text")).cast("double"), lit(0.0))
        clamped_quality = least(
            greatest(quality, lit(MIN_QUALITY)), lit(1 / MIN_QUALITY)
        )
        return -log(hash_to_uniform(lit(self.seed), "doc_id", "text")) / clamped_quality

    def _draws(self, docs: DataFrame) -> DataFrame:
        size = coalesce(self.size(col("text")), lit(0)).cast("bigint")
        return checkpointed(
            docs.select(
                "doc_id",
                _null_safe_source_key(),
                size.alias("size"),
                self._key().alias("key"),
            )
        )

    def _plan(self, draws: DataFrame) -> DataFrame:
        """Compute each source's ``target``, number of full ``epochs``, and sampling cutoff ``last_key``.

        ``n_tied`` rows (usually one) share the cutoff key, and ``n_taken`` of them are sampled.

        The cumulative size in key order is computed in two stages: first over narrow key bands, then over
        the documents in the band that contains the cutoff. Bands have equal width on a log scale, so no
        band holds more than one partition's share of a source, regardless of the quality distribution.
        """
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
            "int"
        )
        targets = self._targets(draws).withColumn("epochs", epochs)
        budgets = targets.select(
            "origin",
            (col("target") - col("epochs") * col("source_size")).alias("budget"),
        )
        banded = draws.withColumn(
            "band", floor(log("key") * get_shuffle_partitions(draws.sparkSession))
        )
        band_sizes = banded.groupBy("origin", "band").agg(F.sum("size").alias("size"))
        cutoff_bands = checkpoint_lookup_table(
            _find_budget_cutoffs(band_sizes.join(budgets, "origin"), "band").drop(
                "size"
            )
        )
        by_key = skew_join(banded, cutoff_bands, ["origin", "band"]).groupBy(
            "origin", "budget", "key"
        )
        key_totals = by_key.agg(F.sum("size").alias("size"), count("*").alias("n_tied"))
        n_taken = floor(col("n_tied") * col("budget") / col("size") + 0.5).alias(
            "n_taken"
        )
        cutoff_keys = _find_budget_cutoffs(key_totals, "key").select(
            "origin", col("key").alias("last_key"), "n_tied", n_taken
        )
        return checkpoint_lookup_table(targets.join(cutoff_keys, "origin", "left"))

    def _targets(self, draws: DataFrame) -> DataFrame:
        """Return ``origin, source_size, target``, redistributing excess budget until no more sources hit their cap."""
        weights = self.weights.groupBy(_null_safe_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = (
            draws.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "origin", "left")
        )
        weight = greatest("weight", lit(0.0))
        cap = self.max_epochs * col("source_size")
        sources, metrics = checkpoint_with_metrics(
            sources, size=F.sum("source_size"), weight=F.sum(weight)
        )
        total_budget = self.total_share * (metrics["size"] or 0)
        size_per_weight = 0.0
        capped_size = 0
        uncapped_weight = metrics["weight"]
        while (
            uncapped_weight
            and (total_budget - capped_size) / uncapped_weight > size_per_weight
        ):
            size_per_weight = (total_budget - capped_size) / uncapped_weight
            is_capped = size_per_weight * weight > cap
            capped_size, uncapped_weight = sources.agg(
                F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
        return sources.select(
            "origin",
            "source_size",
            least(size_per_weight * weight, cap).alias("target"),
        )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use as a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _find_budget_cutoffs(df: DataFrame, order_by: str) -> DataFrame:
    """Return the row per source where the cumulative ``size`` reaches ``budget``, with the budget remaining for it."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy(order_by)
    ) - col("size")
    remaining = df.withColumn("budget", col("budget") - preceding_size)
    return remaining.filter((col("budget") > 0) & (col("budget") <= col("size")))


def _with_copy_counts(df: DataFrame, plan: DataFrame, tiebreaker: Column) -> DataFrame:
    """Add the ``copies`` column. Only partially sampled ties at the cutoff need range-partitioned row numbering."""
    is_at_cutoff = col("key") == col("last_key")
    is_partial_tie = col("n_taken").between(1, col("n_tied") - 1)
    joined = skew_join(df, plan, ["origin"], "left")
    numbered = joined.withColumn("position", lit(1))
    if not plan.filter(is_partial_tie).isEmpty():
        needs_tiebreak = (is_at_cutoff & is_partial_tie).eqNullSafe(True)
        sort_key = struct(tiebreaker, monotonically_increasing_id())
        ties = checkpointed(joined.filter(needs_tiebreak).withColumn("turn", sort_key))
        numbered_ties = with_row_number(ties, ["origin"], ["turn"]).drop("turn")
        numbered = numbered.filter(~needs_tiebreak).unionByName(numbered_ties)
    is_sampled = (col("key") < col("last_key")) | is_at_cutoff & (
        col("position") <= col("n_taken")
    )
    return numbered.withColumn(
        "copies", col("epochs") + when(is_sampled, 1).otherwise(0)
    )
