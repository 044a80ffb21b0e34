"""Community detection on the tag co-occurrence graph, to suggest broader categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from vidlake.operators.joins import skew_join
from vidlake.operators.tagging import catalogue_tags
from vidlake.sources.dataset import read_log
from vidlake.workspace import checkpointed, checkpoint_with_metrics

MIN_MODULARITY_GAIN = 0.005


def find_communities(tags: DataFrame) -> DataFrame:
    """Assign a ``community`` to each tag that co-occurs with another, given ``video_id, tag`` rows.

    The edge weight between two tags is the number of videos with both. Each tag is initially labelled by
    its most-tagged video, so the number of communities scales with the graph but stays small per
    video. Each iteration moves every tag to the community with the highest modularity gain, as in the
    first phase of the Louvain method, and empty communities are dropped. Tag-to-community weights are
    summed over the tag's videos, so tag pairs are never materialised.
    """
    tags = checkpointed(tags)
    neighbour_counts = (
        tags.groupBy("video_id")
        .agg((count("*") - 1).alias("partners"))
        .filter(col("partners") > 0)
    )
    video_tags = checkpointed(skew_join(tags, neighbour_counts, ["video_id"]))
    labels, graph_metrics = checkpoint_with_metrics(
        video_tags.groupBy("tag").agg(
            F.sum("partners").alias("strength"),
            count("*").alias("n_videos"),
            F.max(struct("partners", "video_id"))["video_id"].alias("community"),
        ),
        total=coalesce(F.sum("strength"), lit(1)),
    )
    best_labels, best_modularity = labels, -1.0
    while True:
        moves, metrics = checkpoint_with_metrics(
            _find_best_communities(video_tags, labels, graph_metrics["total"]),
            fit=F.sum("fit"),
        )
        gain = (metrics["fit"] or 0.0) / graph_metrics["total"] - best_modularity
        if gain > 0:
            best_labels = labels
            best_modularity = best_modularity + gain
        if gain < MIN_MODULARITY_GAIN:
            return best_labels.select("tag", "community")
        labels = moves.select(
            "tag", "strength", "n_videos", col("best").alias("community")
        )


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected tag's community and community size. A community is named after its first tag in sort order."""
    labels = checkpointed(find_communities(catalogue_tags(read_log(spark, data_dir))))
    communities = labels.groupBy("community").agg(
        F.min("tag").alias("name"), count("*").alias("community_size")
    )
    return skew_join(labels, communities, ["community"]).select(
        "tag", col("name").alias("community"), "community_size"
    )


def _find_best_communities(
    video_tags: DataFrame, labels: DataFrame, total_strength: int
) -> DataFrame:
    """Add each tag's ``best`` community and its ``fit`` to the current one (observed minus expected edge weight)."""
    tag_counts = (
        skew_join(video_tags, labels.select("tag", "community"), ["tag"])
        .groupBy("video_id", "community")
        .count()
    )
    weights = (
        skew_join(video_tags, tag_counts, ["video_id"])
        .groupBy("tag", "community")
        .agg(F.sum("count").alias("tie"))
    )
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    candidates = skew_join(weights, volumes, ["community"]).withColumnRenamed(
        "community", "option"
    )

    is_current = col("option") == col("community")
    weight = col("tie") - when(is_current, col("n_videos")).otherwise(0)
    volume = col("volume") - when(is_current, col("strength")).otherwise(0)
    score = weight - col("strength") * (volume / total_strength)
    return (
        skew_join(candidates, labels, ["tag"])
        .groupBy(labels.columns)
        .agg(
            max_by("option", struct(score, is_current, "option")).alias("best"),
            F.max(when(is_current, score)).alias("fit"),
        )
    )
