"""User history reports built from the SCD Type 2 user dimension and the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    struct,
    when,
    year,
)

from vidlake.functions.numbers import parse_integer
from vidlake.functions.rules import user_change_rules
from vidlake.functions.times import epoch_day, is_plausible, open_end, to_utc
from vidlake.operators.dimensions import feed_precedence, with_adjacent_versions
from vidlake.operators.joins import fan_out_join, skew_join
from vidlake.operators.ordered import first_per_key, build_active_periods
from vidlake.operators.validation import passes_rules, filter_valid_rows
from vidlake.schemas import USER_ATTRIBUTES
from vidlake.sources.dataset import read_table


def find_history_problems(versions: DataFrame) -> DataFrame:
    """Return one row per version and ``problem``; the result is empty for a consistent user dimension."""
    end = col("effective_end")
    next_start = col("next_start")
    checks = {
        "gap": end < next_start,
        "overlap": end > next_start,
        "not_open": next_start.isNull() & (end != open_end()),
        "wrong_flag": col("is_active") != next_start.isNull(),
    }
    return (
        with_adjacent_versions(
            versions, following={"next_start": col("effective_start")}
        )
        .withColumn(
            "problem",
            explode(
                array(*[when(condition, name) for name, condition in checks.items()])
            ),
        )
        .filter(col("problem").isNotNull())
        .select("user_key", "problem", "id", "effective_start")
    )


def audit_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each version's problems: a ``gap`` or ``overlap`` after it, ``not_open`` or ``wrong_flag``."""
    return find_history_problems(read_table(spark, data_dir, "stored_users"))


def diff_versions(versions: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between consecutive versions."""
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col("old")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in USER_ATTRIBUTES
    ]
    return (
        with_adjacent_versions(versions, previous={"old": struct(*USER_ATTRIBUTES)})
        .filter(col("old").isNotNull())
        .select(
            "id",
            col("effective_start").alias("changed_at"),
            inline(array(*comparisons)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def user_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attribute-level change log, with old and new values, from the user dimension."""
    return diff_versions(read_table(spark, data_dir, "stored_users"))


def count_users_by_month(versions: DataFrame) -> DataFrame:
    """Count users by ``month_start`` and their country as of that date.

    Versions that cover no month start are dropped, and those covering the same months are deduplicated
    to the latest. The date range therefore bounds the rows per user, which are exploded into individual
    months only after the shuffle.
    """
    max_month = lit(
        versions.agg(F.max(_month_index(col("effective_start")))).first()[0]
    ).cast("int")
    microsecond = expr("INTERVAL 1 MICROSECOND")
    month_start = make_date(floor(col("month") / 12), pmod("month", 12) + 1, lit(1))
    return (
        versions.select(
            "id",
            (_month_index(col("effective_start") - microsecond) + 1).alias("first"),
            least(_month_index(col("effective_end") - microsecond), max_month).alias(
                "last"
            ),
            struct("effective_start", "country").alias("version"),
        )
        .filter(col("first") <= col("last"))
        .groupBy("id", "first", "last")
        .agg(F.max("version").alias("version"))
        .repartition("id")
        .withColumn("month", explode(sequence("first", "last")))
        .groupBy("id", "month")
        .agg(F.max("version")["country"].alias("country"))
        .groupBy("month", "country")
        .agg(count("*").alias("n_users"))
        .select(month_start.alias("month_start"), "country", "n_users")
    )


def users_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by country at each month start between the earliest and latest ``effective_start``."""
    return count_users_by_month(read_table(spark, data_dir, "stored_users"))


def compute_change_outcomes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to each change feed row by comparing it with the stored versions.

    A change is a duplicate if another record with the same id and timestamp takes precedence. Otherwise
    it is compared with the user's latest ``effective_start`` known before its load.
    """
    rules = user_change_rules()
    start = col("effective_start")
    # Stored versions have a null load_no, so they sort before every load.
    version_starts = (
        filter_valid_rows(changes, rules)
        .select(
            "id", to_utc(col("timestamp")).alias("effective_start"), "load_no", "seq"
        )
        .unionByName(versions.select("id", start), allowMissingColumns=True)
    )
    prior_loads_window = (
        Window.partitionBy("id")
        .orderBy("load_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_starts = (
        version_starts.groupBy("id", "load_no")
        .agg(F.max(start).alias("latest"))
        .withColumn("latest", F.max("latest").over(prior_loads_window))
    )
    deduplicated = first_per_key(
        version_starts, ["id", "effective_start"], feed_precedence()
    ).filter(col("seq").isNotNull())
    timing = (
        when(isnull("latest"), "new_user")
        .when(col("latest") > start, "late")
        .otherwise("in_order")
    )
    applied_changes = skew_join(deduplicated, prior_starts, ["id", "load_no"]).select(
        "seq", timing.alias("timing")
    )
    skip_reason = when(passes_rules(rules), "duplicate").otherwise("rejected")
    return (
        changes.select("seq", "load_no", "id", skip_reason.alias("otherwise"))
        .join(applied_changes, "seq", "left")
        .select(
            "seq", "load_no", "id", coalesce("timing", "otherwise").alias("outcome")
        )
    )


def classify_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged change as ``rejected``, ``duplicate``, ``new_user``, ``late`` or ``in_order``."""
    return compute_change_outcomes(
        read_table(spark, data_dir, "user_changes"),
        read_table(spark, data_dir, "stored_users"),
    )


def find_subscription_periods(changes: DataFrame) -> DataFrame:
    """Return each subscription period's start, end and duration; end and duration are null while it is active."""
    changes = changes.filter(
        col("id").isNotNull()
        & is_plausible(col("timestamp"))
        & col("subscription").isin("0", "1")
    )
    status_updates = first_per_key(
        changes, ["id", "timestamp"], feed_precedence()
    ).select("id", "timestamp", (col("subscription") == "1").alias("is_on"))
    return build_active_periods(
        status_updates, ["id"], epoch_day(col("timestamp"))
    ).select(
        "id",
        to_utc(col("on_at")).alias("started_at"),
        to_utc(col("off_at")).alias("ended_at"),
        (col("off_at") - col("on_at")).alias("seconds"),
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's subscription periods from the change feed."""
    return find_subscription_periods(read_table(spark, data_dir, "user_changes"))


def creator_key_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each staged video to every stored version of its creator."""
    uploads = read_table(spark, data_dir, "video_uploads")
    videos = uploads.select(
        col("id").alias("video_id"),
        parse_integer(col("creator_id")).alias("creator_id"),
    )
    versions = read_table(spark, data_dir, "stored_users").select(
        col("id").alias("creator_id"),
        col("user_key").alias("creator_key"),
        "effective_start",
    )
    joined = fan_out_join(videos.dropna().distinct(), versions, ["creator_id"], "left")
    return joined.select("video_id", "creator_id", "creator_key", "effective_start")


def _month_index(timestamp: Column) -> Column:
    """Return the number of months since January of year 0."""
    return year(timestamp) * 12 + month(timestamp) - 1
