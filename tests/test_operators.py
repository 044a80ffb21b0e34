"""Tests for the shared operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, floor, least, lit

from tests.properties import exact_pagerank
from tests.support import row_multiset, event, create_df
from vidlake.operators.charts import get_top_unseen_videos
from vidlake.operators.events import flatten_events
from vidlake.operators.graphs import bipartite_core, connected_components, pagerank
from vidlake.operators.intervals import lookup_at
from vidlake.operators.joins import fan_out_join, skew_join, null_safe_anti_join
from vidlake.operators.ordered import with_lag_lead, with_row_number, with_running_total
from vidlake.operators.overlaps import count_common_likers, get_top_overlaps
from vidlake.schemas import ACTIVITY_LOG, EVENT_FIELDS
from vidlake.session import settings

PAIR_SCHEMA = "user_id BIGINT, video_id BIGINT"
KEYED_TIMES = st.sets(st.tuples(st.integers(0, 2), st.integers(0, 30)), min_size=15)


@given(KEYED_TIMES, st.integers(1, 9))
def test_lag_lead_is_independent_of_chunk_width(spark, keyed_times, chunk_width):
    time_col = col("time")
    df = create_df(spark, keyed_times, "key INT, time INT")
    result_df = with_lag_lead(
        df,
        ["key"],
        "time",
        floor(time_col / chunk_width),
        {"before": time_col},
        {"after": time_col},
    )
    expected = []
    for key, times in _group_by_key(keyed_times).items():
        expected += [
            (key, *row) for row in zip(times, [None, *times], [*times[1:], None])
        ]
    assert row_multiset(result_df) == row_multiset(expected)


@given(KEYED_TIMES, st.integers(1, 9))
def test_running_total_is_independent_of_chunk_width(spark, keyed_times, chunk_width):
    time_col = col("time")
    df = create_df(spark, keyed_times, "key INT, time INT")
    result_df = with_running_total(
        df, ["key"], ["time"], floor(time_col / chunk_width), time_col, "total"
    )
    expected = [
        (key, *row)
        for key, times in _group_by_key(keyed_times).items()
        for row in zip(times, accumulate(times))
    ]
    assert row_multiset(result_df) == row_multiset(expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(3000).withColumn("key", least(floor(col("id") / 100), lit(2)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_numbers = dict(
            with_row_number(df, ["key"], [desc("id")])
            .select("id", "position")
            .collect()
        )
    assert row_numbers == {
        row_id: min(end for end in (100, 200, 3000) if end > row_id) - row_id
        for row_id in range(3000)
    }


@given(
    st.lists(
        st.lists(
            st.tuples(
                st.none() | st.integers(0, 2),
                st.none() | st.lists(st.just("a"), max_size=2),
            )
        )
    )
)
def test_flatten_events_is_independent_of_envelope_grouping(spark, groups):
    groups = [
        [event(user_id, 1, "created", tags=tags) for user_id, tags in group]
        for group in groups
    ]
    envelopes = [{**event(9, 9, "like"), "events": group} for group in groups]
    expected = [
        [row[field] for field in EVENT_FIELDS] for group in groups for row in group
    ]
    assert row_multiset(
        flatten_events(create_df(spark, envelopes, ACTIVITY_LOG))
    ) == row_multiset(expected)


@pytest.mark.parametrize("long", [1, 20, 500])
def test_lookup_returns_max_value_of_matching_intervals(spark, long):
    rng = random.Random(long)
    timestamps = [*range(-70, 70), -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1]
    intervals = [
        (rng.choice([0, 0, 0, 0, 1, 2]), *rng.choices(timestamps, k=2), value)
        for value in range(1, 90)
    ]
    intervals += [(2, -(2**63), 2**63 - 1, 0), (3, 5, 5, 1)]
    probes = [
        (key, ts) for key in (0, 0, 1, 2, 3, 4, None) for ts in [*timestamps, None]
    ]

    def get_expected_value(key, ts):
        matching_values = [
            v
            for k, first, last, v in intervals
            if k == key and ts is not None and first <= ts <= last
        ]
        return max(matching_values, default=None)

    history_df = create_df(
        spark, intervals, "key INT, first BIGINT, last BIGINT, value INT"
    )
    result_df = lookup_at(
        create_df(spark, probes, "key INT, moment BIGINT"),
        history_df,
        ["key"],
        col("moment"),
        "found",
        long,
    )
    assert row_multiset(result_df) == row_multiset(
        [(*probe, get_expected_value(*probe)) for probe in probes]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = create_df(
        spark,
        [(1, n) for n in range(900)] + [(2, 0), (2, 0), (3, 0), (None, 0)],
        "key INT, a INT",
    )
    right_df = create_df(
        spark, [(1, 0), (1, 1), (2, 0), (4, 0), (None, 0)], "key INT, b INT"
    )
    assert row_multiset(fan_out_join(left_df, right_df, ["key"], how)) == row_multiset(
        left_df.join(right_df, "key", how)
    )


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="equal types"):
        skew_join(
            create_df(spark, [(1,)], "key INT"),
            create_df(spark, [(1,)], "key BIGINT"),
            ["key"],
        )


def test_anti_join_matches_nulls_and_preserves_duplicates(spark):
    df = create_df(
        spark, [(1, None), (1, None), (1, ""), (1, ""), (None, None)], "a INT, b STRING"
    )
    assert row_multiset(
        null_safe_anti_join(
            df, create_df(spark, [(1, None), (None, None)], "a INT, b STRING")
        )
    ) == {(1, ""): 2}


def test_common_likers_are_counted_across_blocks(spark):
    likes = (
        [(1, video_id) for video_id in range(300)]
        + [(2, video_id) for video_id in range(0, 400, 3)]
        + [(3, 0)]
    )
    expected = [
        (*pair, count)
        for pair, count in _count_common_likers(likes).items()
        if pair[0] < pair[1]
    ]
    assert row_multiset(
        count_common_likers(create_df(spark, likes, PAIR_SCHEMA))
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("heavy_user_likes", "list_length"), [(0, 100), (15, 100), (15, 3), (1000, 100)]
)
def test_top_overlaps_are_independent_of_heavy_user_thresholds(
    spark, monkeypatch, heavy_user_likes, list_length
):
    monkeypatch.setattr("vidlake.operators.overlaps.HEAVY_LIST_LENGTH", list_length)
    rng = random.Random(3)
    likes = {
        (bot_id, video_id)
        for bot_id in range(5)
        for video_id in rng.sample(range(60), 45)
    }
    likes |= {
        (user_id, video_id)
        for user_id in range(10, 50)
        for video_id in rng.sample(range(40, 80), 6)
    }
    related_by_video = _group_by_key(
        (video_id, (-n, related_id))
        for (video_id, related_id), n in _count_common_likers(likes).items()
        if n >= 3
    )
    expected = [
        (video_id, related_id, -negated_count, rank)
        for video_id, ranked in related_by_video.items()
        for rank, (negated_count, related_id) in enumerate(ranked[:4], 1)
    ]
    assert row_multiset(
        get_top_overlaps(create_df(spark, likes, PAIR_SCHEMA), 4, 3, heavy_user_likes)
    ) == row_multiset(expected)


def test_top_unseen_videos_skips_any_number_of_seen_videos(spark):
    chart_df = spark.range(1, 201).selectExpr(
        "'a' AS chart", "id AS position", "id AS video_id"
    )
    seen_by_user = {
        1: [],
        2: range(1, 151),
        3: [2, 4, 190],
        4: range(1, 200),
        5: range(1, 201),
    }
    user_charts_df = create_df(
        spark,
        [(user_id, "a") for user_id in seen_by_user],
        "user_id BIGINT, chart STRING",
    )
    seen_df = create_df(
        spark,
        [
            (user_id, video_id)
            for user_id, videos in seen_by_user.items()
            for video_id in videos
        ],
        PAIR_SCHEMA,
    )
    actual = _group_by_key(
        get_top_unseen_videos(chart_df, user_charts_df, seen_df, 3)
        .select("user_id", "video_id")
        .collect()
    )
    expected = {1: [1, 2, 3], 2: [151, 152, 153], 3: [1, 3, 5], 4: [200]}
    assert {user_id: videos[:3] for user_id, videos in actual.items()} == expected
    assert not any(
        set(videos) & set(seen_by_user[user_id]) for user_id, videos in actual.items()
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1100)],
        (-5, -4),
        (-4, -5),
        (7000, 7000),
    ]
    expected = {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(1000, 1100), 2000], 1000),
        -5: -5,
        -4: -5,
    }
    assert row_multiset(
        connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))
    ) == row_multiset(expected.items())


@pytest.mark.parametrize(
    "edges",
    [
        {(1, 2): 1},
        {(1, 2): 3, (1, 3): 1, (2, 1): 1, (2, 3): 1, (3, 1): 2, (3, 2): 1, (4, 1): 1},
    ],
    ids=["ends in a sink", "has no sink"],
)
def test_pagerank_matches_exact_solution(spark, edges):
    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        "source BIGINT, target BIGINT, weight INT",
    )
    assert dict(pagerank(edges_df).collect()) == pytest.approx(
        exact_pagerank(edges), rel=1e-6
    )


def test_bipartite_core_iteratively_prunes_chain(spark):
    core_edges = [(user_id, video_id) for user_id in (1, 2) for video_id in (1, 2)]
    chain_edges = [
        (user_id, video_id)
        for user_id in range(3, 7)
        for video_id in (user_id - 1, user_id)
    ]
    assert row_multiset(
        bipartite_core(
            create_df(spark, core_edges + chain_edges, PAIR_SCHEMA),
            {"user_id": 2, "video_id": 2},
        )
    ) == row_multiset(core_edges)


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in sorted(pairs):
        groups[key].append(value)
    return groups


def _count_common_likers(likes):
    return Counter(
        pair
        for videos in _group_by_key(likes).values()
        for pair in permutations(videos, 2)
    )
