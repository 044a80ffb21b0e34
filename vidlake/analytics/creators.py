"""Creator rankings based on the users who like their videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from vidlake.operators.events import like_pairs, video_creators
from vidlake.operators.graphs import pagerank
from vidlake.operators.joins import skew_join
from vidlake.sources.dataset import read_log
from vidlake.workspace import checkpointed


def build_fan_edges(log: DataFrame) -> DataFrame:
    """Build user-to-creator edges weighted by the number of videos liked (``n_liked``), excluding self-loops."""
    return (
        skew_join(like_pairs(log), video_creators(log), ["video_id"])
        .filter(col("user_id") != col("creator_id"))
        .groupBy("user_id", "creator_id")
        .agg(count("*").alias("n_liked"))
    )


def rank_creators(log: DataFrame) -> DataFrame:
    """Count videos, likes and fans per creator, and rank creators by fan count.

    Ranks come from the histogram of fan counts, which for n likes has fewer than sqrt(2n) + 1 rows.
    This avoids sorting all creators in a single partition.
    """
    creators = checkpointed(
        video_creators(log)
        .unionByName(build_fan_edges(log), allowMissingColumns=True)
        .groupBy("creator_id")
        .agg(
            count("video_id").alias("n_videos"),
            coalesce(F.sum("n_liked"), lit(0)).alias("likes"),
            count("user_id").alias("fans"),
        )
    )
    n_ranked_higher = F.sum("count").over(Window.orderBy(desc("fans"))) - col("count")
    ranks = (
        creators.groupBy("fans")
        .count()
        .select("fans", (n_ranked_higher + 1).alias("rank"))
    )
    return skew_join(creators, ranks, ["fans"]).select(*creators.columns, "rank")


def creator_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank creators by number of fans (other users who like any of their videos). Ties share a rank."""
    return rank_creators(read_log(spark, data_dir))


def creator_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank on the user-to-creator like graph, giving influential fans more weight."""
    edges = build_fan_edges(read_log(spark, data_dir)).toDF(
        "source", "target", "weight"
    )
    return pagerank(edges).withColumnRenamed("node", "user_id")
