"""Suggest a category for each user from the tags of the videos they like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from vidlake.models.linear import fit_logistic_regression, is_held_out
from vidlake.operators.events import like_pairs
from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import first_per_key
from vidlake.operators.tagging import catalogue_tags
from vidlake.operators.tastes import count_tag_preferences
from vidlake.operators.users import interests
from vidlake.sources.dataset import read_log, read_profiles
from vidlake.workspace import checkpointed, map_concurrently, checkpoint_with_metrics


def suggest_categories(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Train on users who are not ``held_out``, and predict the most likely ``category`` for each user.

    Candidates are the user's liked tags that at least one training user lists as a category. A logistic
    regression estimates the probability that a candidate is listed, given the user's affinity for it
    and its popularity. Users without candidates fall back to the most common category.
    """
    inputs = [
        like_pairs(log),
        catalogue_tags(log),
        profiles.select("user_id", "categories"),
    ]
    likes, tags, profiles = map_concurrently(log.sparkSession, checkpointed, inputs)
    training_interests = interests(profiles.filter(~is_held_out("user_id")))
    categories, default_category = _count_categories(training_interests, tags)
    tagged_likes = skew_join(
        likes, tags.select("video_id").distinct(), ["video_id"], "left_semi"
    )
    users = tagged_likes.groupBy("user_id").agg(count("*").alias("n_likes"))
    users = checkpointed(users.join(profiles, "user_id", "left_semi"))

    preferences = count_tag_preferences(
        likes, skew_join(tags, categories, ["tag"], "left_semi")
    )
    user_candidates = preferences.own.withColumn(
        "n_videos", col("n_videos") + col("n_shared")
    )
    user_candidates = skew_join(user_candidates, categories, ["tag"])
    probability = _fit_category_probability(
        skew_join(user_candidates, users, ["user_id"]), training_interests
    )

    def select_top_candidate(candidates: DataFrame, key: str) -> DataFrame:
        # n_likes shifts the logit equally for all of a user's candidates, so any constant preserves the ranking.
        return first_per_key(
            candidates.withColumn("n_likes", lit(1)), [key], [probability.desc(), "tag"]
        )

    shared_candidates = skew_join(
        preferences.shared.withColumnRenamed("n_shared", "n_videos"),
        categories,
        ["tag"],
    )
    top_shared = skew_join(
        preferences.circles,
        select_top_candidate(shared_candidates, "circle"),
        ["circle"],
    )
    predictions = select_top_candidate(
        user_candidates.unionByName(top_shared, allowMissingColumns=True), "user_id"
    )
    return users.join(predictions.select("user_id", "tag"), "user_id", "left").select(
        "user_id",
        is_held_out("user_id").alias("held_out"),
        coalesce("tag", lit(default_category)).alias("category"),
    )


def suggest_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest one category for each user who has a profile and has liked a tagged video."""
    return suggest_categories(read_log(spark, data_dir), read_profiles(spark, data_dir))


def _count_categories(
    user_interests: DataFrame, tags: DataFrame
) -> tuple[DataFrame, str | None]:
    """Return the user and video counts per category, and the category listed by the most users."""
    video_counts = tags.groupBy("tag").agg(count("*").alias("n_carrying"))
    categories, metrics = checkpoint_with_metrics(
        user_interests.groupBy("tag")
        .agg(count("*").alias("n_listing"))
        .join(video_counts, "tag", "left"),
        commonest=max_by("tag", struct("n_listing", "tag")),
    )
    return categories, metrics["commonest"]


def _fit_category_probability(
    candidates: DataFrame, user_interests: DataFrame
) -> Column:
    """Model the probability that a user lists a candidate, training on users who list at least one category."""
    training = skew_join(
        candidates,
        user_interests.select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    )
    training = training.join(
        user_interests.withColumn("is_listed", lit(True)), ["user_id", "tag"], "left"
    )
    features = [
        F.log(name) for name in ("n_videos", "n_likes", "n_listing", "n_carrying")
    ]
    return fit_logistic_regression(training, features, col("is_listed").isNotNull())
