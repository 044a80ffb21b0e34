"""Segment users by tag preference, using k-means on vectors that are never fully materialized.

A user's vector is the L2-normalized sum of their liked videos' tag vectors. Both its dot product with a
centroid and the centroid itself can therefore be computed as sums over videos. Each iteration is linear in
the number of likes plus video-tag pairs, regardless of tag cardinality or the number of tags per video.

However, summing over videos shuffles every like in every iteration. To avoid that, per-user counts of the most
common tags are precomputed as arrays. Only rare tags and those of heavily tagged videos are joined through videos.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from vidlake.operators.events import like_pairs
from vidlake.operators.joins import skew_join, spread
from vidlake.operators.tagging import TAG_COUNT_THRESHOLD, catalogue_tags
from vidlake.operators.tastes import TagPreferences, count_tag_preferences
from vidlake.sources.dataset import read_log
from vidlake.workspace import (
    checkpointed,
    map_concurrently,
    checkpoint_and_count,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
)

N_SEGMENTS = 8
SEED = 7
MAX_MISASSIGNED_FRACTION = 0.04
# Common tags use 16-bit indices to keep the per-user arrays compact.
COMMON_TAGS = 20_000

# Centroids are stored with one row per tag and one coordinate column per segment.
_CENTROID_COLUMNS = [f"centre_{segment}" for segment in range(N_SEGMENTS)]


def cluster_users_by_tags(
    log: DataFrame, max_misassigned_fraction: float = MAX_MISASSIGNED_FRACTION
) -> DataFrame:
    """Return each user's number of liked tags and their ``segment``.

    A user's vector counts their liked videos per tag and is L2-normalized, so segments reflect
    preference rather than activity level. Centroids are initialized to random directions. Iteration stops
    when at most ``max_misassigned_fraction`` of users are closer to another segment's centroid than to their own.
    """
    likes, tags = map_concurrently(
        log.sparkSession, checkpointed, [like_pairs(log), catalogue_tags(log)]
    )
    preferences = count_tag_preferences(likes, tags)
    vectors = _UserTagVectors(likes, tags, preferences)
    users, n_users = checkpoint_and_count(
        _compute_vector_norms(preferences).withColumn("segment", lit(None).cast("int"))
    )
    random_directions = {
        name: xxhash64(lit(SEED), lit(name), "tag") / 2.0**63
        for name in _CENTROID_COLUMNS
    }
    centroids = tags.select("tag").distinct().withColumns(random_directions)
    squared_norms = dict.fromkeys(_CENTROID_COLUMNS, 0.0)
    cluster_sizes = {
        name: count_if(col("segment") == segment)
        for segment, name in enumerate(_CENTROID_COLUMNS)
    }
    while True:
        assignments = _reassign_clusters(
            vectors.times(centroids).join(users.hint("shuffle_hash"), "user_id"),
            squared_norms,
        )
        assignments, metrics = checkpoint_with_metrics(
            assignments, n_moved=count_if("has_moved"), **cluster_sizes
        )
        if metrics["n_moved"] <= max_misassigned_fraction * n_users:
            return users.select("user_id", "n_tags", "segment")
        users = assignments.drop("has_moved")
        weights = {
            name: _centroid_weight(segment, metrics[name])
            for segment, name in enumerate(_CENTROID_COLUMNS)
        }
        centroids, squared_norms = checkpoint_with_metrics(
            vectors.weighted_sums(
                users.withColumns(weights).select("user_id", *_CENTROID_COLUMNS)
            ),
            **{
                name: F.sum(col(name) * col(name))
                for name in _CENTROID_COLUMNS
                if metrics[name]
            },
        )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user who likes a tagged video to one of eight k-means segments."""
    return cluster_users_by_tags(read_log(spark, data_dir))


class _UserTagVectors:
    """Unnormalized user vectors, stored as two additive parts: per-user arrays and residual like and tag rows."""

    def __init__(self, likes: DataFrame, tags: DataFrame, preferences: TagPreferences):
        common_tags = (
            preferences.own.groupBy("tag")
            .count()
            .orderBy(desc("count"), "tag")
            .limit(COMMON_TAGS)
        )
        tag_index = (
            row_number().over(Window.orderBy("tag")).cast("smallint").alias("tag_no")
        )
        self._common = checkpoint_lookup_table(common_tags.select("tag", tag_index))
        entry = struct(col("n_videos").cast("int").alias("n_videos"), "tag_no")
        self._lists = checkpointed(
            spread(
                skew_join(preferences.own, self._common, ["tag"]).select(
                    "user_id", "tag_no", "n_videos"
                ),
                ["user_id"],
            )
            .groupBy("user_id")
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .select("user_id", "entries.tag_no", "entries.n_videos")
        )
        heavily_tagged_videos = (
            tags.groupBy("video_id").count().filter(col("count") > TAG_COUNT_THRESHOLD)
        )
        annotated_tags = skew_join(
            skew_join(tags, self._common, ["tag"], "left"),
            heavily_tagged_videos,
            ["video_id"],
            "left",
        )
        self._tags, _ = checkpoint_and_count(
            annotated_tags.filter(isnull("tag_no") | isnotnull("count")).select(
                tags.columns
            )
        )
        self._likes, _ = checkpoint_and_count(
            skew_join(
                likes,
                self._tags.select("video_id").distinct(),
                ["video_id"],
                "left_semi",
            )
        )

    def times(self, centroids: DataFrame) -> DataFrame:
        """Return the dot product of each user's vector with every centroid."""
        common_coordinates = broadcast(
            skew_join(centroids, self._common, ["tag"]).drop("tag")
        )
        common_terms = self._lists.select("user_id", _explode_vector_entries()).join(
            common_coordinates, "tag_no"
        )
        residual_terms = skew_join(
            self._likes,
            _sum_linked_values(self._tags, centroids, "tag", "video_id"),
            ["video_id"],
        )
        return _weighted_sums(
            common_terms.unionByName(residual_terms, allowMissingColumns=True),
            "user_id",
            coalesce("n_videos", lit(1)),
        )

    def weighted_sums(self, weights: DataFrame) -> DataFrame:
        """Return the weighted sum of user vectors for each column of ``weights``, with one row per tag."""
        entries = self._lists.join(
            weights.hint("shuffle_hash"), "user_id", "left"
        ).select(*_CENTROID_COLUMNS, _explode_vector_entries())
        common_sums = skew_join(
            _weighted_sums(entries, "tag_no", col("n_videos")), self._common, ["tag_no"]
        ).drop("tag_no")
        residual_sums = _sum_linked_values(
            self._tags,
            _sum_linked_values(self._likes, weights, "user_id", "video_id"),
            "video_id",
            "tag",
        )
        return _weighted_sums(common_sums.unionByName(residual_sums), "tag")


def _explode_vector_entries() -> Column:
    return inline(arrays_zip("tag_no", "n_videos"))


def _compute_vector_norms(preferences: TagPreferences) -> DataFrame:
    """Return the tag count and L2 norm (``length``) of each user's unnormalized vector."""
    n_own = col("n_videos").cast("double")
    n_shared = col("n_shared").cast("double")
    user_terms = preferences.own.select(
        "user_id", (n_shared == 0).cast("bigint"), n_own * (n_own + 2 * n_shared)
    )
    cohort_terms = preferences.shared.groupBy("circle").agg(
        count("*").alias("n"), F.sum(n_shared * n_shared).alias("squares")
    )
    terms = user_terms.union(
        skew_join(preferences.circles, cohort_terms, ["circle"]).drop("circle")
    ).toDF("user_id", "n", "squares")
    return terms.groupBy("user_id").agg(
        F.sum("n").alias("n_tags"), sqrt(F.sum("squares")).alias("length")
    )


def _sum_linked_values(
    links: DataFrame, values: DataFrame, source: str, target: str
) -> DataFrame:
    """Join ``links`` to ``values`` on ``source`` and sum the centroid columns by ``target``."""
    return _weighted_sums(skew_join(links, values, [source]), target)


def _weighted_sums(values: DataFrame, key: str, weight: Column | int = 1) -> DataFrame:
    return values.groupBy(key).agg(
        *(F.sum(col(name) * weight).alias(name) for name in _CENTROID_COLUMNS)
    )


def _reassign_clusters(
    dot_products: DataFrame, squared_norms: dict[str, float]
) -> DataFrame:
    """Reassign each user to the nearest centroid, unless the improvement is within rounding error."""
    distances = array(
        *(
            squared_norms.get(name, math.inf) - 2 * col(name) / col("length")
            for name in _CENTROID_COLUMNS
        )
    )
    min_distance = array_min("distances")
    is_unchanged = (get("distances", "segment") <= min_distance + 1e-12).eqNullSafe(
        True
    )
    segment = (
        when(is_unchanged, col("segment"))
        .otherwise(array_position("distances", min_distance) - 1)
        .cast("int")
    )
    return dot_products.withColumn("distances", distances).select(
        "user_id",
        "n_tags",
        "length",
        segment.alias("segment"),
        (~is_unchanged).alias("has_moved"),
    )


def _centroid_weight(segment: int, n_members: int) -> Column:
    return when(
        col("segment") == segment, 1 / (col("length") * max(n_members, 1))
    ).otherwise(0.0)
