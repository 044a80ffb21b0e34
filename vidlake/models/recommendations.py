"""Recommend videos by declared interests or by collaborative filtering on likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    row_number,
    struct,
)

from vidlake.operators.charts import get_top_unseen_videos, collect_user_videos
from vidlake.operators.events import (
    select_clean_events,
    count_likers,
    flatten_events,
    has_both_ids,
    is_type,
)
from vidlake.operators.joins import fan_out_join, skew_join, spread
from vidlake.operators.ordered import top_per_key, with_row_number
from vidlake.operators.tagging import catalogue_tags
from vidlake.operators.users import interests
from vidlake.sources.dataset import read_log, read_profiles, read_table
from vidlake.workspace import (
    checkpointed,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
)

TOP_K_BY_CATEGORY = 5
TOP_K_BY_LIKES = 10
MIN_LIKES = 5
COHORTS_PER_USER = 10
# Smoothing term added to the cohort size to down-weight like rates from very small cohorts.
SHRINKAGE = 10
# Cohorts with more total likes than this are ranked across multiple tasks.
LARGE_COHORT_THRESHOLD = 250_000


def recommend(
    likes: DataFrame,
    users: DataFrame,
    limit: int = TOP_K_BY_LIKES,
    circles_per_user: int = COHORTS_PER_USER,
) -> DataFrame:
    """Rank the videos that each of ``users`` has not liked yet, given distinct user-video like pairs.

    Users are grouped into overlapping cohorts, one for each of their ``circles_per_user`` most popular liked
    videos. Each cohort ranks videos by its members' likes, and its top unseen videos are scored by the fraction
    of members who like them. All likes are used, and the cost is linear in their number. Remaining slots are
    padded with the most popular videos at negative scores, so a list is short only if no candidates remain.
    """
    like_counts = checkpointed(count_likers(likes))
    seed_likes = top_per_key(
        skew_join(likes, like_counts, ["video_id"]),
        ["user_id"],
        [desc("likers"), "video_id"],
        circles_per_user,
    )
    members = checkpointed(seed_likes.select("user_id", col("video_id").alias("chart")))
    order = [desc("score"), "video_id"]

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        scores = candidates.groupBy("user_id", "video_id").agg(
            F.sum("vote").cast("double").alias("score")
        )
        return top_per_key(scores, ["user_id"], order, limit)

    cohort_rankings = checkpointed(_rank_cohort_videos(likes, members, limit))
    cohort_recs = checkpointed(
        get_top_unseen_videos(
            cohort_rankings,
            members.join(users, "user_id", "left_semi"),
            likes,
            limit,
            rank_candidates,
        )
    )

    fallback_users = users.join(
        cohort_recs.filter(col("rank") == limit), "user_id", "left_anti"
    ).withColumn("chart", lit(0))
    global_ranking = checkpointed(
        with_row_number(like_counts, [], [desc("likers"), "video_id"]).withColumn(
            "chart", lit(0)
        )
    )
    fallback_recs = get_top_unseen_videos(
        global_ranking, fallback_users, likes, limit
    ).withColumn("score", -1 / col("likers"))
    scored = (
        cohort_recs.unionByName(fallback_recs, allowMissingColumns=True)
        .groupBy("user_id", "video_id")
        .agg(F.max("score").alias("score"))
    )
    return top_per_key(scored, ["user_id"], order, limit).select(
        "user_id", "rank", "video_id", "score"
    )


def recommend_from_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten videos to each user with at least five liked videos.

    Each such user's latest like is held out of training for evaluation.
    """
    likes = checkpointed(
        select_clean_events(read_log(spark, data_dir), ["like"])
        .groupBy("user_id", "video_id")
        .agg(F.min("timestamp").alias("timestamp"))
    )
    held_out = checkpointed(
        likes.groupBy("user_id")
        .agg(
            F.max(struct("timestamp", "video_id"))["video_id"].alias("video_id"),
            count("*").alias("n_likes"),
        )
        .filter(col("n_likes") >= MIN_LIKES)
    )
    training = checkpointed(
        likes.drop("timestamp").join(held_out, ["user_id", "video_id"], "left_anti")
    )
    return recommend(training, held_out.select("user_id"))


def recommend_popular_matches(
    log: DataFrame, profiles: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Rank the public videos in each user's categories, excluding those the user liked or created."""
    seen = checkpointed(
        flatten_events(log, ["like", "created"], ["user_id", "video_id", "event"])
        .filter(has_both_ids())
        .groupBy("user_id", "video_id")
        .agg(bool_or(is_type("like")).alias("is_liked"))
    )
    user_categories = checkpointed(
        interests(profiles).withColumnRenamed("tag", "chart")
    )
    private_videos = (
        uploads.filter(col("private") == 1)
        .select(col("id").alias("video_id"))
        .distinct()
    )
    category_videos = (
        catalogue_tags(log)
        .withColumnRenamed("tag", "chart")
        .transform(skew_join, private_videos, ["video_id"], "left_anti")
        .transform(
            skew_join, count_likers(seen.filter("is_liked")), ["video_id"], "left"
        )
        .fillna({"likers": 0})
    )
    order = [desc("likers"), "video_id"]
    rankings = checkpointed(with_row_number(category_videos, ["chart"], order))
    candidates = (
        get_top_unseen_videos(rankings, user_categories, seen, TOP_K_BY_CATEGORY)
        .select("user_id", "video_id", "likers")
        .distinct()
    )
    return top_per_key(candidates, ["user_id"], order, TOP_K_BY_CATEGORY).select(
        "user_id", "rank", "video_id", "likers"
    )


def recommend_by_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most liked public, unseen videos in each user's categories."""
    profiles = read_profiles(spark, data_dir)
    uploads = read_table(spark, data_dir, "video_uploads")
    return recommend_popular_matches(read_log(spark, data_dir), profiles, uploads)


def _rank_cohort_videos(likes: DataFrame, members: DataFrame, limit: int) -> DataFrame:
    """Rank each cohort's videos by member likes, truncated to the maximum depth any member needs.

    For small cohorts, each member's likes are shuffled as one array, then counted and ranked within the partition.
    """
    # Decimal sums are order-independent, which keeps ties and ranks deterministic.
    smoothed_like_rate = (col("count") / (col("n_members") + SHRINKAGE)).cast(
        "decimal(8,7)"
    )
    is_large = col("n_likes") > LARGE_COHORT_THRESHOLD
    user_like_counts = checkpointed(
        likes.groupBy("user_id").agg(count("*").alias("n_likes"))
    )
    depth = (F.max("n_likes") + limit).alias("depth")
    cohort_stats, metrics = checkpoint_with_metrics(
        skew_join(members, user_like_counts, ["user_id"])
        .groupBy("chart")
        .agg(count("*").alias("n_members"), depth, F.sum("n_likes").alias("n_likes")),
        n_counted=F.sum("n_likes"),
        n_large=count_if(is_large),
    )

    def rank_small_cohorts(likes: DataFrame, members: DataFrame) -> DataFrame:
        member_videos = members.join(
            collect_user_videos(likes), "user_id", "left"
        ).select("chart", "videos")
        position = row_number().over(
            Window.partitionBy("chart").orderBy(desc("count"), "video_id")
        )
        return (
            spread(member_videos, ["chart"], metrics["n_counted"] or 0)
            .select("chart", explode_outer("videos").alias("video_id"))
            .groupBy("chart", "video_id")
            .count()
            .withColumn("position", position.cast("bigint"))
            .join(cohort_stats.hint("shuffle_hash"), "chart")
            .withColumn("vote", smoothed_like_rate)
        )

    if metrics["n_large"]:
        large_cohorts, heavy_users = (
            checkpoint_lookup_table(stats.filter(is_large))
            for stats in (cohort_stats, user_like_counts)
        )
        small_cohort_members, large_cohort_members = (
            skew_join(members, large_cohorts, ["chart"], how)
            for how in ("left_anti", "left_semi")
        )
        counts = (
            fan_out_join(likes, large_cohort_members, ["user_id"])
            .groupBy("chart", "video_id")
            .count()
        )
        scored_videos = skew_join(counts, large_cohorts, ["chart"]).withColumn(
            "vote", smoothed_like_rate
        )
        rankings = rank_small_cohorts(
            skew_join(likes, heavy_users, ["user_id"], "left_anti"),
            small_cohort_members,
        )
        rankings = rankings.unionByName(
            with_row_number(scored_videos, ["chart"], [desc("vote"), "video_id"])
        )
    else:
        rankings = rank_small_cohorts(likes, members)
    return rankings.filter(col("position") <= col("depth")).select(
        "chart", "position", "video_id", "vote"
    )
