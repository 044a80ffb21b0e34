"""Forecast a video's likes in the week after its first day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expm1, greatest, least, lit, log1p

from vidlake.functions.times import DAY, HOUR, epoch_floor
from vidlake.models.linear import fit_linear_regression, is_held_out
from vidlake.operators.events import select_clean_events, clean_events, is_type
from vidlake.operators.joins import skew_join
from vidlake.sources.dataset import read_log
from vidlake.workspace import checkpointed

HORIZON = 8 * DAY
# Cap log-scale predictions to keep forecasts finite. No like count can reach e**44.
MAX_LOG_LIKES = 44.0


def forecast_likes(log: DataFrame) -> DataFrame:
    """Train on videos that are not ``held_out``, and return ``predicted`` alongside the actual ``next_week_likes``.

    Fits a log-scale linear regression on first-day likes, comments and tag edits, plus likes in the
    second half of that day, which indicate whether engagement is rising or falling.
    """
    max_landed_at = lit(log.agg(epoch_floor(F.max("landed_at"))).first()[0]).cast(
        "bigint"
    )
    creations = (
        select_clean_events(log, ["created"])
        .groupBy("video_id")
        .agg(F.min("timestamp").alias("created"))
        .filter(col("created") + HORIZON <= max_landed_at)
    )
    age = col("timestamp") - col("created")
    is_first_day = age.between(0, DAY - 1)
    is_like = is_type("like")
    feature_conditions = {
        "first_day_likes": is_first_day & is_like,
        "second_half_likes": is_first_day & is_like & (age >= 12 * HOUR),
        "comments": is_first_day & is_type("commented"),
        "tag_edits": is_first_day & is_type("add_tags", "remove_tags"),
    }
    videos = checkpointed(
        skew_join(clean_events(log), creations, ["video_id"])
        .groupBy("video_id")
        .agg(
            count_if(is_like & age.between(DAY, HORIZON - 1)).alias("next_week_likes"),
            *[
                count_if(condition).alias(name)
                for name, condition in feature_conditions.items()
            ],
        )
        .withColumn("held_out", is_held_out("video_id"))
    )
    # Small counts are mostly noise, so the log(likes + 10) feature lets the slope increase as likes grow.
    features = [
        *[log1p(name) for name in feature_conditions],
        F.log(col("first_day_likes") + 10),
    ]
    log_likes = fit_linear_regression(
        videos.filter(~col("held_out")), features, log1p("next_week_likes")
    )
    predicted = expm1(least(greatest(log_likes, lit(0.0)), lit(MAX_LOG_LIKES)))
    return videos.select(
        "video_id",
        "held_out",
        "first_day_likes",
        "next_week_likes",
        predicted.alias("predicted"),
    )


def forecast_video_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast likes on days 2 to 8 for each video old enough to evaluate the forecast."""
    return forecast_likes(read_log(spark, data_dir))
