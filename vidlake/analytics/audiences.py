"""Audience overlap and similarity between videos, based on likes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    rank,
    struct,
)

from vidlake.functions.numbers import set_fingerprint
from vidlake.operators.events import like_pairs
from vidlake.operators.graphs import bipartite_core
from vidlake.operators.joins import fan_out_join, skew_join
from vidlake.operators.overlaps import get_top_overlaps
from vidlake.sources.dataset import read_log
from vidlake.workspace import checkpointed

RELATED_VIDEOS = 5
MIN_COMMON_LIKERS = 3
MIN_AUDIENCE = 5
MIN_SIMILARITY = Fraction(1, 2)
LARGE_AUDIENCE = 20_000
CORE_DEGREES = {"user_id": 5, "video_id": 10}


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's top five related videos by common likers, requiring at least three in common."""
    likes = checkpointed(like_pairs(read_log(spark, data_dir)))
    related = get_top_overlaps(likes, RELATED_VIDEOS, MIN_COMMON_LIKERS)
    return related.select(
        "video_id", "rank", "related_id", col("common").alias("common_likers")
    )


def find_similar_audiences(log: DataFrame) -> DataFrame:
    """Return every similar pair, ``video_a < video_b``, with its exact ``similarity`` and no false negatives.

    Such pairs suggest a series or coordinated liking. Videos with identical likers are grouped by a
    128-bit fingerprint, compared through one representative, and expanded to individual videos at the end.
    """
    likes = checkpointed(like_pairs(log))
    audiences = (
        likes.groupBy("video_id")
        .agg(count("*").alias("size"), set_fingerprint("user_id").alias("fingerprint"))
        .filter(col("size") >= MIN_AUDIENCE)
    )
    representatives = audiences.groupBy("size", "fingerprint").agg(
        F.min("video_id").alias("leader")
    )
    videos = checkpointed(
        skew_join(audiences, representatives, ["size", "fingerprint"]).drop(
            "fingerprint"
        )
    )

    is_representative = col("video_id") == col("leader")
    representative_likes = skew_join(
        likes, videos.filter(is_representative).drop("leader"), ["video_id"]
    )
    identical_pairs = (
        videos.filter(~is_representative)
        .select("leader", "leader", lit(1.0))
        .distinct()
    )
    pairs = (
        _find_similar_pairs(representative_likes)
        .union(identical_pairs)
        .toDF("leader_a", "leader_b", "similarity")
    )
    members = videos.select("leader", "video_id")
    pairs = checkpointed(skew_join(members.toDF("leader_a", "a"), pairs, ["leader_a"]))
    pairs = fan_out_join(pairs, members.toDF("leader_b", "b"), ["leader_b"])
    return pairs.filter(
        (col("leader_a") != col("leader_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("video_a"),
        greatest("a", "b").alias("video_b"),
        "similarity",
    )


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all video pairs with at least five likers each and an audience Jaccard similarity of at least 0.5."""
    return find_similar_audiences(read_log(spark, data_dir))


def engaged_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest subgraph where each user likes at least five videos and each video has at least ten likers."""
    core = bipartite_core(like_pairs(read_log(spark, data_dir)), CORE_DEGREES)
    endpoints = [
        struct(lit(kind).alias("kind"), col(f"{kind}_id").alias("id"))
        for kind in ("user", "video")
    ]
    return (
        core.select(inline(array(*endpoints)))
        .groupBy("kind", "id")
        .agg(count("*").alias("degree"))
    )


def generate_candidate_pairs(likes: DataFrame) -> DataFrame:
    """Generate candidate video pairs from ``user_id, video_id, size`` rows using prefix and size filtering.

    Two similar videos must share one of their least active likers, so only that prefix is joined. The
    ``smaller`` video must share a larger fraction of its likers, so its prefix is shorter. Only videos in the
    same or adjacent size classes are compared. ``at_best`` is an upper bound on the overlap, based on suffix
    lengths: any uncounted common likers are all in the suffix of the video whose prefix ends at the lower activity.
    """
    activity = likes.groupBy("user_id").agg(count("*").alias("activity"))
    ranked = checkpointed(
        _with_activity_ranks(checkpointed(skew_join(likes, activity, ["user_id"])))
    )
    smaller_overlap_ratio = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    min_overlap = math.ceil(MIN_AUDIENCE * smaller_overlap_ratio)
    # Size classes are slightly wider than the maximum size ratio, so rounding errors cannot drop a valid pair.
    size_class = floor(F.log(float(1 / MIN_SIMILARITY) + 0.01, "size"))

    def select_prefix(ratio: Fraction, size_classes: Column) -> DataFrame:
        n_at_least_as_active = col("n_from_here")
        is_in_prefix = (
            n_at_least_as_active * ratio.denominator >= col("size") * ratio.numerator
        )
        prefix = ranked.filter(is_in_prefix & (n_at_least_as_active >= min_overlap))
        return prefix.select(
            "user_id",
            size_classes.alias("size_class"),
            "video_id",
            "size",
            "n_more_active",
        )

    def get_suffix_bound(ratio: Fraction, size_col: str) -> Column:
        return (
            greatest(
                ceil(col(size_col) * ratio.numerator / ratio.denominator),
                lit(min_overlap),
            )
            - 1
        )

    max_suffix_size = greatest(
        get_suffix_bound(smaller_overlap_ratio, "its_size"),
        get_suffix_bound(MIN_SIMILARITY, "size"),
    )
    smaller = select_prefix(smaller_overlap_ratio, size_class).toDF(
        "user_id", "size_class", "smaller", "its_size", "its_rest"
    )
    larger = select_prefix(MIN_SIMILARITY, explode(array(size_class - 1, size_class)))
    is_ordered = array("its_size", "smaller") < array("size", "video_id")
    return (
        fan_out_join(smaller, larger, ["user_id", "size_class"])
        .filter(is_ordered & (col("its_size") >= col("size") * float(MIN_SIMILARITY)))
        .groupBy(
            "smaller", "video_id", (col("its_size") + col("size")).alias("both_sizes")
        )
        .agg(
            (
                count("*") + F.min(least("its_rest", "n_more_active", max_suffix_size))
            ).alias("at_best")
        )
    )


def _find_similar_pairs(likes: DataFrame) -> DataFrame:
    """Find similar pairs in ``user_id, video_id, size`` rows: prune candidates by upper bound, then verify exactly."""
    likes = checkpointed(likes)
    max_similarity = col("at_best") / (col("both_sizes") - col("at_best"))
    candidates = (
        generate_candidate_pairs(likes)
        .filter(max_similarity >= float(MIN_SIMILARITY))
        .drop("at_best")
    )
    smaller_video_likes = likes.select(col("video_id").alias("smaller"), "user_id")
    likers = fan_out_join(checkpointed(candidates), smaller_video_likes, ["smaller"])
    return (
        skew_join(
            likers,
            likes.select("video_id", "user_id"),
            ["video_id", "user_id"],
            "left_semi",
        )
        .groupBy("smaller", "video_id")
        .agg((count("*") / (F.max("both_sizes") - count("*"))).alias("similarity"))
        .filter(col("similarity") >= float(MIN_SIMILARITY))
    )


def _with_activity_ranks(likes: DataFrame) -> DataFrame:
    """Add counts of the video's likers who are more active than, and at least as active as, each row's user.

    Large audiences are pre-aggregated to one row per activity level to bound the window partition size:
    n likes have fewer than sqrt(2n) distinct levels.
    """
    window = Window.partitionBy("video_id").orderBy(desc("activity"))
    is_large = col("size") > LARGE_AUDIENCE
    small_audiences = likes.filter(~is_large).withColumns(
        {
            "n_from_here": count("*").over(window),
            "n_more_active": rank().over(window) - 1,
        }
    )
    large_audiences = likes.filter(is_large)
    levels = (
        large_audiences.groupBy("video_id", "activity")
        .count()
        .withColumn("n_from_here", F.sum("count").over(window))
    )
    levels = levels.withColumn("n_more_active", col("n_from_here") - col("count")).drop(
        "count"
    )
    return small_audiences.unionByName(
        skew_join(large_audiences, levels, ["video_id", "activity"])
    )
