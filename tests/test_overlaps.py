"""Tests for counting common likers: shuffles, skew from popular videos, duplicates and null IDs."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import row_multiset, event, final_plan, create_df, write_dataset
from vidlake.analytics.audiences import related_videos
from vidlake.operators import overlaps
from vidlake.operators.joins import skew_join
from vidlake.session import settings


@pytest.fixture
def likes(spark):
    """Return likes for 4,000 users, each with four videos unique to them and one shared by all."""
    return spark.range(20_000).selectExpr(
        "id div 5 AS user_id", "if(id % 5 = 0, 99999, id) AS video_id"
    )


def partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_non_skewed_video_pairs_are_counted_without_shuffle(likes):
    plan = final_plan(overlaps.count_common_likers(likes))
    assert re.search(r"HashAggregate.*\n.*HashAggregate.*partial_count", plan)


def test_partitions_scale_with_pair_count_and_split_hot_video(
    spark, likes, monkeypatch
):
    monkeypatch.setattr("vidlake.operators.joins.ROWS_PER_TASK", 2000)
    monkeypatch.setattr(overlaps, "CROWDED_VIDEO_PAIRS", 200)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = partition_sizes(overlaps.count_common_likers(likes))
    assert sum(sizes) == 40_000 and max(sizes) < 2500


@pytest.mark.parametrize("crowded_video_pairs", [0, 40, 10_000])
def test_counts_are_independent_of_hot_video_threshold(
    spark, monkeypatch, crowded_video_pairs
):
    monkeypatch.setattr(overlaps, "BLOCK_SIZE", 4)
    monkeypatch.setattr(overlaps, "CROWDED_VIDEO_PAIRS", crowded_video_pairs)
    likes_by_user = {
        user_id: sorted(i * 7 % 17 - 5 for i in range(user_id)) for user_id in range(15)
    }
    likes_df = create_df(
        spark,
        [
            (user_id, video_id)
            for user_id in likes_by_user
            for video_id in likes_by_user[user_id]
        ],
        "user_id BIGINT, video_id BIGINT",
    )
    expected = Counter(
        pair for videos in likes_by_user.values() for pair in combinations(videos, 2)
    )
    assert row_multiset(overlaps.count_common_likers(likes_df)) == row_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def test_prunes_pairs_that_cannot_qualify_before_heavy_user_join(
    spark, likes, monkeypatch
):
    join_input_counts = []

    def spy_skew_join(facts_df, lookup_df, *args):
        if "heavy_a" in lookup_df.columns:
            join_input_counts.append(facts_df.count())
        return skew_join(facts_df, lookup_df, *args)

    monkeypatch.setattr(overlaps, "skew_join", spy_skew_join)
    bot_likes_df = spark.range(600).selectExpr("-1L", "id")
    user_likes_df = spark.range(1, 3).selectExpr("-2L", "id")
    related_df = overlaps.get_top_overlaps(
        likes.union(bot_likes_df).union(user_likes_df), limit=5, min_common=3
    )
    assert row_multiset(related_df) == row_multiset([(1, 2, 3, 1), (2, 1, 3, 1)])
    assert join_input_counts == [1]


def test_related_videos_ignores_duplicate_likes_and_null_ids(spark, tmp_path):
    events = [
        event(user_id, video_id, "like", None)
        for user_id in (1, 2, 3, None)
        for video_id in (10, 20, None)
    ]
    events += [
        event(user_id, 30, "like", ts) for user_id in (1, 2, None) for ts in (1, 1, 2)
    ]
    related_df = related_videos(
        spark, write_dataset(tmp_path, activity_log=[*events, event(None, None, None)])
    )
    assert row_multiset(related_df) == row_multiset([(10, 1, 20, 3), (20, 1, 10, 3)])
