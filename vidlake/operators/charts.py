"""Select each user's top unseen videos from video rankings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from vidlake.operators.joins import fan_out_join, skew_join, spread
from vidlake.workspace import (
    checkpointed,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
)

MAX_LIST_LENGTH = 1000


def get_top_unseen_videos(
    rankings: DataFrame,
    follows: DataFrame,
    seen: DataFrame,
    limit: int,
    reduce_per_user: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return at least the top ``limit`` unseen videos of each ranking that a ``user_id`` follows.

    ``rankings`` has ``chart``, a 1-based ``position`` and ``video_id``; ``follows`` has ``user_id, chart``;
    ``seen`` has ``user_id, video_id``. Users are never joined to full rankings. For a user who has seen n
    videos, every required entry is within the first n + ``limit`` positions, and at most ``limit`` positions
    after the start or after a seen entry. Only unseen entries in those positions are returned.

    Candidates are shuffled as arrays, or as rows when the search depth exceeds ``MAX_LIST_LENGTH``.
    ``reduce_per_user`` reduces each user's candidates, which needs no extra shuffle on the array path.
    """
    depth = coalesce("count", lit(0)) + limit
    is_deep = col("depth") > MAX_LIST_LENGTH
    follows = skew_join(
        follows.filter(isnotnull("user_id")),
        seen.groupBy("user_id").count(),
        ["user_id"],
        "left",
    )
    follows, metrics = checkpoint_with_metrics(
        follows.select("user_id", "chart", depth.alias("depth")),
        n_places=F.sum("depth"),
        n_deep=count_if(is_deep),
    )
    if not metrics["n_deep"]:
        return reduce_per_user(
            _get_unseen_by_lists(
                rankings, follows, seen, limit, metrics["n_places"] or 0
            )
        )

    heavy_user_follows = follows.filter(is_deep)
    heavy_users, heavy_user_ranking_ids = (
        checkpoint_lookup_table(heavy_user_follows.select(key).distinct())
        for key in ("user_id", "chart")
    )
    light_user_seen, heavy_user_seen = (
        skew_join(seen, heavy_users, ["user_id"], how)
        for how in ("left_anti", "left_semi")
    )
    list_candidates = _get_unseen_by_lists(
        rankings, follows.filter(~is_deep), light_user_seen, limit, metrics["n_places"]
    )
    row_candidates = _get_unseen_by_rows(
        skew_join(rankings, heavy_user_ranking_ids, ["chart"], "left_semi"),
        heavy_user_follows,
        heavy_user_seen,
        limit,
    )
    return reduce_per_user(list_candidates).unionByName(reduce_per_user(row_candidates))


def collect_user_videos(pairs: DataFrame, n_output_rows: int = 0) -> DataFrame:
    """Collect each user's ``videos`` into an array for a co-partitioned join. The arrays must be small."""
    by_user = spread(
        pairs.select("user_id", "video_id"), ["user_id"], n_output_rows
    ).groupBy("user_id")
    return by_user.agg(collect_list("video_id").alias("videos")).hint("shuffle_hash")


def _get_unseen_by_lists(
    rankings: DataFrame,
    follows: DataFrame,
    seen: DataFrame,
    limit: int,
    n_positions: int,
) -> DataFrame:
    fields = [name for name in rankings.columns if name not in ("chart", "position")]
    top_entries = (
        rankings.filter(col("position") <= MAX_LIST_LENGTH)
        .groupBy("chart")
        .agg(sort_array(collect_list(struct("position", *fields))).alias("entries"))
        .select("chart", *[col("entries")[name].alias(name) for name in fields])
    )
    candidates = skew_join(follows, top_entries, ["chart"]).select(
        "user_id",
        "chart",
        *[F.slice(name, 1, col("depth").cast("int")).alias(name) for name in fields],
    )
    seen_candidates = array_intersect("video_id", coalesce("videos", array()))
    seen_positions = array_prepend(
        transform(
            seen_candidates, lambda video: array_position("video_id", video).cast("int")
        ),
        0,
    )
    candidate_ranges = transform(
        "taken", lambda pos: sequence(pos, least(pos + limit, size("video_id")))
    )
    # Use explode_outer so that Spark does not recompute the positions just to filter out empty arrays.
    return (
        spread(candidates, ["user_id"], n_positions)
        .join(collect_user_videos(seen, n_positions), "user_id", "left")
        .withColumn("taken", seen_positions)
        .withColumn("free", array_except(flatten(candidate_ranges), "taken"))
        .withColumn("position", explode_outer("free"))
        .filter(isnotnull("position"))
        .select(
            "user_id",
            "chart",
            "position",
            *[get(name, col("position") - 1).alias(name) for name in fields],
        )
        .withColumn("position", col("position").cast("bigint"))
    )


def _get_unseen_by_rows(
    rankings: DataFrame, follows: DataFrame, seen: DataFrame, limit: int
) -> DataFrame:
    group_keys = ["user_id", "chart"]
    positions = rankings.select("chart", "video_id", "position")
    seen_positions = checkpointed(
        skew_join(
            fan_out_join(seen, follows, ["user_id"]), positions, ["chart", "video_id"]
        )
        .filter(col("position") <= col("depth"))
        .select(*follows.columns, "position")
        .unionByName(follows.withColumn("position", lit(0)))
    )
    offsets = explode(
        sequence(lit(0), least(lit(limit), col("depth") - col("position")))
    )
    unseen_positions = (
        seen_positions.withColumn("step", offsets)
        .groupBy(*group_keys, (col("position") + col("step")).alias("position"))
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
    )
    return skew_join(unseen_positions.drop("step"), rankings, ["chart", "position"])
