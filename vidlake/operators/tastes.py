"""Count each user's liked videos by tag."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from vidlake.functions.numbers import set_fingerprint
from vidlake.operators.joins import skew_join
from vidlake.operators.tagging import TAG_COUNT_THRESHOLD
from vidlake.workspace import checkpointed, checkpoint_lookup_table


@dataclass(frozen=True)
class TagPreferences:
    """Per-user and per-cohort tag counts, which sum to a user's total counts.

    Joining every liker of a popular video to its thousands of tags would explode the row count. Users who
    like the same set of heavily tagged videos therefore form a cohort (``circle``), counted only once.

    - ``own``: ``user_id, tag, n_videos`` for regular videos, with the cohort's count as ``n_shared``.
    - ``circles``: ``user_id, circle`` for users who like a heavily tagged video.
    - ``shared``: ``circle, tag, n_shared`` for heavily tagged videos.
    """

    own: DataFrame
    circles: DataFrame
    shared: DataFrame


def count_tag_preferences(likes: DataFrame, tags: DataFrame) -> TagPreferences:
    """Count likes per tag from distinct ``user_id, video_id`` and ``video_id, tag`` rows, both read several times."""
    tag_counts = tags.groupBy("video_id").agg(count("*").alias("n_tags"))
    heavily_tagged_videos = checkpoint_lookup_table(
        tag_counts.filter(col("n_tags") > TAG_COUNT_THRESHOLD)
    )
    heavily_tagged_likes = skew_join(likes, heavily_tagged_videos, ["video_id"])
    cohorts = heavily_tagged_likes.groupBy("user_id").agg(
        set_fingerprint("video_id").alias("circle")
    )
    cohort_likes = (
        skew_join(heavily_tagged_likes, cohorts, ["user_id"])
        .select("circle", "video_id")
        .distinct()
    )
    cohort_counts = checkpoint_lookup_table(
        _count_tags(cohort_likes, tags, "circle", "n_shared")
    )

    user_counts = _count_tags(
        likes,
        skew_join(tags, heavily_tagged_videos, ["video_id"], "left_anti"),
        "user_id",
        "n_videos",
    )
    user_counts = skew_join(
        skew_join(user_counts, cohorts, ["user_id"], "left"),
        cohort_counts,
        ["circle", "tag"],
        "left",
    )
    return TagPreferences(
        checkpointed(user_counts.drop("circle").fillna({"n_shared": 0})),
        cohorts,
        cohort_counts,
    )


def _count_tags(
    likes: DataFrame, tags: DataFrame, group_col: str, count_col: str
) -> DataFrame:
    return (
        skew_join(likes, tags, ["video_id"])
        .groupBy(group_col, "tag")
        .agg(count("*").alias(count_col))
    )
