"""Predict user subscriptions from profile and activity features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    posexplode,
    size,
    when,
)

from vidlake.functions.tags import split_categories
from vidlake.models.linear import fit_logistic_regression, is_held_out
from vidlake.operators.events import deduplicate_events, is_type
from vidlake.operators.joins import skew_join
from vidlake.schemas import EVENT_TYPES
from vidlake.sources.dataset import read_log, read_profiles
from vidlake.workspace import checkpointed, checkpoint_with_metrics

# Target encoding smoothing: the pseudo-count of users at the base rate added to each country or category.
PRIOR_USERS = 20


def predict_subscription_probabilities(
    log: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Train on users who are not ``held_out`` and predict a ``probability`` for all labelled users.

    The logistic regression uses the user's event counts by type and the subscription rates of
    other training users with the same country and categories.
    """
    users, metrics = checkpoint_with_metrics(
        profiles.filter(col("subscription").isin("0", "1")).select(
            "user_id",
            col("subscription").cast("int").alias("label"),
            is_held_out("user_id").alias("held_out"),
            "country",
            split_categories(col("categories")).alias("categories"),
        ),
        base_rate=coalesce(avg(when(~col("held_out"), col("label"))), lit(0.5)),
    )
    event_counts = (
        deduplicate_events(log, EVENT_TYPES)
        .groupBy("user_id")
        .agg(
            *[
                count_if(is_type(event_type)).alias(f"n_{event_type}")
                for event_type in EVENT_TYPES
            ]
        )
    )
    lifts = _target_encode_traits(users, metrics["base_rate"])
    examples = checkpointed(
        users.join(lifts, "user_id", "left")
        .join(event_counts, "user_id", "left")
        .fillna(0)
    )
    features = [
        col("country_lift"),
        col("category_lift"),
        log1p(size("categories")),
        *[log1p(f"n_{event_type}") for event_type in EVENT_TYPES],
    ]
    probability = fit_logistic_regression(
        examples.filter(~col("held_out")), features, col("label")
    )
    return examples.select(
        col("user_id").alias("id"),
        "label",
        "held_out",
        probability.alias("probability"),
    )


def predict_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subscription probability of each user with a known subscription flag."""
    return predict_subscription_probabilities(
        read_log(spark, data_dir), read_profiles(spark, data_dir)
    )


def _target_encode_traits(users: DataFrame, base_rate: float) -> DataFrame:
    """Target-encode each user's country and categories as summed lifts over the base subscription rate.

    Each training user's own label is excluded (leave-one-out), as target leakage would overfit rare values.
    """
    is_training = ~col("held_out")
    feature_values = users.select(
        "user_id",
        is_training.cast("int").alias("weight"),
        when(is_training, col("label")).otherwise(0).alias("subscribes"),
        posexplode(array_prepend("categories", col("country"))).alias("index", "trait"),
    ).withColumn("is_country", col("index") == 0)
    totals = feature_values.groupBy("is_country", "trait").agg(
        F.sum("weight").alias("n_users"), F.sum("subscribes").alias("n_subscribers")
    )
    n_other_users = col("n_users") - col("weight")
    excess_subscribers = (
        col("n_subscribers") - col("subscribes") - base_rate * n_other_users
    )
    # Cast to decimal so that sums are order-independent.
    lift = (excess_subscribers / (n_other_users + PRIOR_USERS)).cast("decimal(8,6)")
    return (
        skew_join(feature_values, totals, ["is_country", "trait"])
        .groupBy("user_id")
        .agg(
            F.sum(when(col("is_country"), lift)).alias("country_lift"),
            F.sum(when(~col("is_country"), lift)).alias("category_lift"),
        )
    )
