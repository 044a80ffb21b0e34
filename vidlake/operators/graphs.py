"""Iterative graph algorithms built from joins and aggregations, with checkpoints to truncate lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from vidlake.operators.joins import skew_join
from vidlake.workspace import (
    FIELD_BYTES,
    broadcast_if_small,
    checkpointed,
    checkpoint_with_metrics,
)

STEPS_PER_CHECK = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id of its ``component``.

    ``edges`` is an undirected, two-column edge list. This is the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves
    path lengths, never adds edges, and handles high-degree nodes with a map-side min aggregation.
    """
    endpoint_cols = edges.columns
    canonical_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    canonical_edges = checkpointed(
        canonical_edges.filter(col("high") != col("low")).distinct()
    )
    while True:
        nodes, metrics = checkpoint_with_metrics(
            _neighbourhoods(canonical_edges), unsettled=count_if("is_unsettled")
        )
        if not metrics["unsettled"]:
            return nodes.select("node", col("lowest").alias("component"))
        canonical_edges = checkpointed(_small_star(_large_star(canonical_edges, nodes)))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` for weighted edges ``source, target, weight``.

    Dangling nodes distribute their score evenly over all nodes. Iteration stops when the relative change
    in every score is below ``tolerance``, so the convergence criterion is independent of graph size.

    A score is a uniform base score plus contributions from incoming edges. Most nodes have no incoming
    edges, so only those that do are iterated, along with a null sentinel node that holds the sum of all
    base scores. The remaining nodes' edges are aggregated once into the sentinel's outgoing transitions.
    """
    edges = checkpointed(edges)
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    nodes, graph_stats = checkpoint_with_metrics(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out"), bool_or(isnull("weight")).alias("is_target")
        ),
        n_nodes=count("*"),
    )
    if not graph_stats["n_nodes"]:
        return nodes.select("node", lit(0.0).alias("score"))
    transitions = checkpointed(_build_transitions(edges, nodes, graph_stats["n_nodes"]))
    mass = col("mass")
    is_sentinel = col("node").isNull()

    def propagate_mass(masses: DataFrame) -> DataFrame:
        # Avoid a broadcast, which would collect all scores on the driver in every iteration.
        source_masses = masses.select(_null_safe_key(col("node")), "mass").hint(
            "shuffle_hash"
        )
        new_mass = damping * F.sum(col("share") * mass) + when(
            is_sentinel, 1 - damping
        ).otherwise(0.0)
        return (
            skew_join(transitions, source_masses, ["sender"])
            .groupBy("node")
            .agg(new_mass.alias("mass"))
        )

    masses = (
        transitions.select("node")
        .distinct()
        .withColumn("mass", is_sentinel.cast("double"))
    )
    while True:
        for _ in range(STEPS_PER_CHECK - 1):
            masses = propagate_mass(masses)
        previous_masses = checkpointed(masses)
        masses, metrics = checkpoint_with_metrics(
            propagate_mass(previous_masses)
            .unionByName(
                previous_masses.withColumnRenamed("mass", "before"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.max(mass).alias("mass"), F.max("before").alias("before")),
            moved=F.max(
                F.abs(mass - col("before"))
                / (mass + (1 - damping) / graph_stats["n_nodes"])
            ),
            bases=F.sum(when(is_sentinel, mass)),
        )
        if metrics["moved"] < tolerance:
            score = metrics["bases"] / graph_stats["n_nodes"] + coalesce(mass, lit(0.0))
            return nodes.join(masses.hint("shuffle_hash"), "node", "left").select(
                "node", score.alias("score")
            )


def bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the distinct edges left after iteratively pruning nodes below their column's minimum degree.

    The edges are checkpointed once. Each iteration prunes both sides and shuffles only the pruned
    nodes' edges, to decrement their neighbours' degrees.
    """
    edges = checkpointed(edges)
    endpoints = [
        struct(lit(side).alias("side"), col(column).alias("id"))
        for side, column in enumerate(min_degrees)
    ]
    directed_edges = edges.select(
        stack(lit(2), *endpoints, *reversed(endpoints)).alias("node", "neighbour")
    )
    is_below_min_degree = col("degree") < get(
        lit(list(min_degrees.values())), col("node.side")
    )
    degrees = directed_edges.groupBy("node").agg(count("*").alias("degree"))
    while True:
        degrees, metrics = checkpoint_with_metrics(
            degrees, n_weak=count_if(is_below_min_degree)
        )
        if not metrics["n_weak"]:
            break
        pruned_nodes = broadcast_if_small(
            degrees.filter(is_below_min_degree).select("node"),
            4 * FIELD_BYTES * metrics["n_weak"],
        )
        decrements = (
            skew_join(directed_edges, pruned_nodes, ["node"], "left_semi")
            .groupBy(col("neighbour").alias("node"))
            .count()
        )
        remaining = degrees.filter(~is_below_min_degree).join(
            decrements, "node", "left"
        )
        degrees = remaining.select(
            "node", (col("degree") - coalesce("count", lit(0))).alias("degree")
        )
    core = edges
    for side, column in enumerate(min_degrees):
        core_nodes = degrees.filter(col("node.side") == side).select(
            col("node.id").alias(column)
        )
        core = skew_join(core, core_nodes, [column], "left_semi")
    return core.select(edges.columns)


def _build_transitions(edges: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Return the transition probability (``share``) from each ``sender`` to each ``node``.

    Dangling nodes send all their mass to the null sentinel, which propagates the base scores along every
    edge. Zero-probability transitions to the sentinel are kept so that it always appears in the result.
    """
    source = col("source")
    sentinel = lit(None).cast("bigint")
    source_nodes = nodes.withColumnRenamed("node", "source")
    edge_transitions = skew_join(edges, source_nodes, ["source"]).select(
        source,
        "is_target",
        col("target").alias("node"),
        (col("weight") / col("out")).alias("share"),
    )
    to_sentinel = source_nodes.select(
        source, "is_target", sentinel, isnull("out").cast("double")
    )
    transitions = edge_transitions.union(to_sentinel)
    from_sentinel = transitions.groupBy("node").agg(
        (F.sum("share") / n_nodes).alias("share"), _null_safe_key(sentinel)
    )
    return (
        transitions.filter("is_target")
        .select("node", "share", _null_safe_key(source))
        .unionByName(from_sentinel)
    )


def _null_safe_key(node: Column) -> Column:
    """Wrap a node in a struct to build a null-safe join key, so that the sentinel joins like any other node."""
    return struct(node.alias("node")).alias("sender")


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum id in each node's closed neighbourhood. Only star centres and leaves count as converged."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    is_unconverged = (F.min("low") < col("node")) & (count("*") > 1)
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), is_unconverged.alias("is_unsettled")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum node in its closed neighbourhood."""
    min_neighbours = nodes.select(col("node").alias("low"), "lowest")
    return skew_join(edges, min_neighbours, ["low"]).select(
        "high", col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        skew_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )
