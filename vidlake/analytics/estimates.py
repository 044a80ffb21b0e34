"""Approximate aggregations using mergeable sketches, which shuffle a small summary per group instead of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    date_add,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from vidlake.functions.times import day_to_date, epoch_day
from vidlake.operators.events import (
    select_clean_events,
    clean_events,
    flatten_events,
    has_both_ids,
    is_clean,
)
from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import with_running_total
from vidlake.sources.dataset import read_log
from vidlake.sources.tables import overwrite_table
from vidlake.workspace import checkpointed, new_scratch_path

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
HLL_PRECISION = 14
ROLLING_DAYS = (1, 7, 28)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile summary's rank error is at most 1 / SUMMARY_POINTS + 1 / SUMMARY_ACCURACY, or 0.0026.
SUMMARY_POINTS = 400
SUMMARY_ACCURACY = 10_000

# Keeps the error of each estimated count below 1/4,000 of total occurrences.
HEAVY_HITTER_COUNTERS = 10_000
# The support threshold lies between 1/200 (must be reported) and 1/400 (must not be reported).
HEAVY_HITTER_SUPPORT_DIVISOR = 300
# Per-partition sketches are merged into this many intermediate groups before the final merge.
HEAVY_HITTER_MERGE_GROUPS = 256


def build_daily_user_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per ``event_date``. Sketches can be merged across any set of days."""
    event_date = day_to_date(epoch_day(col("timestamp"))).alias("event_date")
    return (
        select_clean_events(log)
        .groupBy(event_date)
        .agg(hll_sketch_agg("user_id", HLL_PRECISION).alias("users"))
    )


def estimate_rolling_active_users(
    sketches: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct users over the rolling windows ending on each date in ``sketches``."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .withColumn("event_date", date_add("event_date", age))
        .join(sketches.select("event_date"), "event_date", "left_semi")
        .groupBy("event_date")
        .agg(*estimates)
    )


def approx_video_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who liked or commented on each video."""
    return (
        flatten_events(
            read_log(spark, data_dir), ["like", "commented"], ["user_id", "video_id"]
        )
        .filter(has_both_ids())
        .groupBy("video_id")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("user_id", HLL_PRECISION)).alias(
                "audience"
            )
        )
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches, then estimate 1-day, 7-day and 28-day active users."""
    sketches = overwrite_table(
        build_daily_user_sketches(read_log(spark, data_dir)),
        new_scratch_path(spark, "daily-users"),
    )
    return estimate_rolling_active_users(sketches)


def estimate_like_delay_quantiles(log: DataFrame) -> DataFrame:
    """Return each tag's exact ``n_likes`` and its like delays at ``QUANTILES``, with a rank error of at most 0.003.

    A like counts once for each tag of its video. To avoid fanning out likes by tag, one quantile summary is
    built per video, and only its distinct points are joined to the tags.
    """
    creations = flatten_events(
        log, ["created"], ["user_id", "video_id", "timestamp", "tags"]
    ).filter(is_clean())
    creation_tags = checkpointed(
        creations.select("video_id", "timestamp", explode_outer("tags").alias("tag"))
        .groupBy("video_id", nullif("tag", lit("")).alias("tag"))
        .agg(F.min("timestamp").alias("created"))
    )
    tags = creation_tags.select("video_id", "tag").dropna()
    percentiles = [(step + 1) / SUMMARY_POINTS for step in range(SUMMARY_POINTS)]
    videos = creation_tags.groupBy("video_id").agg(F.min("created").alias("created"))
    points = (
        skew_join(clean_events(log, ["like"]), videos, ["video_id"])
        .withColumn("delay", col("timestamp") - col("created"))
        .filter(col("delay") >= 0)
        .groupBy("video_id")
        .agg(
            count("*").alias("n_likes"),
            percentile_approx("delay", percentiles, SUMMARY_ACCURACY).alias("points"),
        )
        .select("video_id", "n_likes", explode("points").alias("delay"))
        .groupBy("video_id", "delay")
        .agg(F.sum("n_likes").alias("weight"))
    )
    return _merged_quantiles(skew_join(tags, points, ["video_id"]))


def approx_like_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay in seconds from video creation to each like, per tag set at creation."""
    return estimate_like_delay_quantiles(read_log(spark, data_dir))


def find_heavy_hitters(log: DataFrame) -> DataFrame:
    """Return each heavy hitter ``item`` with its ``kind`` and estimated count, including duplicates.

    A single pass builds a fixed-size frequent-items sketch per kind, so the raw IDs are never shuffled.
    """
    items_by_kind = create_map(
        lit("user"),
        array(col("user_id").cast("string")),
        lit("video"),
        array(col("video_id").cast("string")),
        lit("tag"),
        col("tags"),
    )
    # Overestimated counts can put slightly more than HEAVY_HITTER_SUPPORT_DIVISOR items above the threshold.
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {HEAVY_HITTER_COUNTERS}), {2 * HEAVY_HITTER_SUPPORT_DIVISOR})"
    )
    return (
        flatten_events(log, fields=["user_id", "video_id", "tags"])
        .select(explode(items_by_kind).alias("kind", "items"))
        .select("kind", explode("items").alias("item"))
        .filter(col("item").isNotNull())
        .groupBy("kind", spark_partition_id() % HEAVY_HITTER_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(item, {HEAVY_HITTER_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy("kind")
        .agg(top_items.alias("leaders"), F.sum("total").alias("total"))
        .select("kind", "total", inline("leaders"))
        .filter(col("count") * HEAVY_HITTER_SUPPORT_DIVISOR >= col("total"))
        .select("kind", "item", col("count").alias("n_estimate"))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, videos and tags that account for roughly 1/300 or more of the occurrences of their kind."""
    return find_heavy_hitters(read_log(spark, data_dir))


def _merged_quantiles(points: DataFrame) -> DataFrame:
    """Compute per-tag quantiles from summary points, weighting each point by its video's like count."""
    weights = checkpointed(
        points.groupBy("tag", "delay").agg(F.sum("weight").alias("weight"))
    )
    totals = weights.groupBy("tag").agg(F.sum("weight").alias("total"))
    cumulative = with_running_total(
        weights, ["tag"], ["delay"], epoch_day(col("delay")), col("weight"), "reached"
    )
    quantiles = [
        F.min(when(col("reached") >= quantile * col("total"), col("delay"))).alias(name)
        for name, quantile in QUANTILES.items()
    ]
    n_likes = call_function("div", F.max("total"), lit(SUMMARY_POINTS))
    return (
        skew_join(cumulative, totals, ["tag"])
        .groupBy("tag")
        .agg(n_likes.alias("n_likes"), *quantiles)
    )
