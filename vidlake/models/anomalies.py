"""Detect anomalous accounts by scoring how far their behaviour deviates from the population."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
)

from vidlake.analytics.audits import count_foreign_edits
from vidlake.functions.numbers import floor_div
from vidlake.functions.times import DAY, HOUR
from vidlake.operators.events import clean_events, is_type
from vidlake.sources.dataset import read_log, read_table
from vidlake.workspace import checkpointed

SIGNALS = (
    "likes",
    "comments",
    "busiest_minute",
    "longest_day_hours",
    "edits_per_video",
    "foreign_tag_edits",
    "profile_changes",
    "extra_emails",
    "extra_countries",
)
# A sparse signal has almost no variance, which would make a single occurrence look extreme.
# This value is added to its variance, scaled by its fraction of zeros.
SPARSE_VARIANCE = 0.1
# Added to every variance to keep the covariance matrix invertible.
RIDGE = 1e-3
# Under a nine-dimensional normal distribution, one account in 25,000 would exceed this distance.
ANOMALY_THRESHOLD = 6.0

_EVENT_TYPES_BY_METRIC = {
    "likes": ["like"],
    "comments": ["commented"],
    "creations": ["created"],
    "tag_edits": ["add_tags", "remove_tags"],
}


def compute_account_signals(log: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` for every user with a clean event or a profile change."""
    minute = col("minute")
    activity = (
        clean_events(log)
        .groupBy("user_id", floor_div(col("timestamp"), 60).alias("minute"))
        .agg(
            count("*").alias("busiest_minute"),
            *[
                count_if(is_type(*types)).alias(name)
                for name, types in _EVENT_TYPES_BY_METRIC.items()
            ],
        )
        .withColumn(
            "hour_bit",
            call_function("shiftleft", lit(1), (minute * 60 % DAY / HOUR).cast("int")),
        )
        .groupBy("user_id", floor_div(minute * 60, DAY))
        .agg(*_rollup_aggregates(), bit_count(bit_or("hour_bit")).alias("hours"))
        .groupBy("user_id")
        .agg(
            *_rollup_aggregates(),
            F.max("hours").cast("bigint").alias("longest_day_hours"),
        )
        .withColumn("edits_per_video", col("tag_edits") / (col("creations") + 1))
    )
    foreign_edits = (
        count_foreign_edits(log)
        .groupBy("user_id")
        .agg(F.sum(col("n_adds") + col("n_removes")).alias("foreign_tag_edits"))
    )
    change_counts = (
        user_changes.filter(col("id").isNotNull())
        .groupBy(col("id").alias("user_id"))
        .agg(
            count_distinct("timestamp").alias("profile_changes"),
            greatest(count_distinct("email") - 1, lit(0)).alias("extra_emails"),
            greatest(count_distinct("country") - 1, lit(0)).alias("extra_countries"),
        )
    )
    signals = activity.join(foreign_edits, "user_id", "left").join(
        change_counts, "user_id", "full"
    )
    return signals.fillna(0).select("user_id", *SIGNALS)


def score_accounts(signals: DataFrame) -> DataFrame:
    """Add each account's anomaly ``score``, ``is_unusual`` flag and ``main_signal``.

    The score is the Mahalanobis distance of the log counts, so it detects unusual combinations even when
    no single count is extreme. The model is refitted without the outliers from the first fit, which
    would otherwise inflate the covariance and mask each other.
    """
    signals = checkpointed(signals)
    distance, _ = _fit_gaussian(signals)
    distance, main_signal = _fit_gaussian(signals.filter(distance < ANOMALY_THRESHOLD))
    return signals.withColumns({"score": distance, "main_signal": main_signal}).select(
        "user_id",
        "score",
        (col("score") >= ANOMALY_THRESHOLD).alias("is_unusual"),
        "main_signal",
        *SIGNALS,
    )


def score_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active account for timing, likes, tag edits or profile changes that look automated."""
    return score_accounts(
        compute_account_signals(
            read_log(spark, data_dir), read_table(spark, data_dir, "user_changes")
        )
    )


def _rollup_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in _EVENT_TYPES_BY_METRIC]
    return [*sums, F.max("busiest_minute").alias("busiest_minute")]


def _fit_gaussian(signals: DataFrame) -> tuple[Column, Column]:
    """Fit a Gaussian and return expressions for the Mahalanobis distance and the signal with the highest z-score."""
    features = [log1p(name) for name in SIGNALS]
    rows, columns = np.tril_indices(len(features))
    moments = signals.agg(
        array(*[avg(feature) for feature in features]),
        array(
            *[
                avg(features[row] * features[column])
                for row, column in zip(rows, columns)
            ]
        ),
        array(*[avg((col(name) == 0).cast("int")) for name in SIGNALS]),
    ).first()
    means, second_moments, zero_fractions = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    covariance = np.diag(SPARSE_VARIANCE * zero_fractions + RIDGE)
    covariance[rows, columns] += second_moments - means[rows] * means[columns]

    centred = [feature - float(mean) for feature, mean in zip(features, means)]
    whitening_matrix = np.tril(np.linalg.inv(np.linalg.cholesky(covariance))).tolist()
    whitened = [
        sum(weight * value for weight, value in zip(weights, centred) if weight)
        for weights in whitening_matrix
    ]
    z_scores = [
        struct((value / float(stddev)).alias("excess"), lit(name).alias("signal"))
        for name, value, stddev in zip(SIGNALS, centred, np.sqrt(covariance.diagonal()))
    ]
    return (
        F.round(sqrt(sum(component**2 for component in whitened)), 4),
        greatest(*z_scores)["signal"],
    )
