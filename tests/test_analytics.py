"""Edge-case tests for the analytics reports, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.support import (
    OPEN_END,
    utc_datetime,
    row_multiset,
    event,
    create_df,
    user,
    write_dataset,
)
from vidlake.analytics import (
    accounts,
    affinity,
    audiences,
    creators,
    engagement,
    tags,
    user_history,
)
from vidlake.schemas import ACTIVITY_LOG, DIM_USER, USER_CHANGE

DAY = 86_400


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (affinity.tag_affinity, [(1, 0, 2), (2, 3, 0), (3, 0, 1)]),
        (affinity.tag_affinity_substring, [(1, 2, 0), (2, 3, 0), (3, 0, 1)]),
        (affinity.tag_affinity_at_like_time, [(1, 0, 2), (2, 1, 2), (3, 0, 1)]),
    ],
)
def test_tag_affinity_with_exact_substring_and_point_in_time_matching(
    spark, tmp_path, query, expected
):
    creator, unknown_user = 4, 5
    events = [
        event(creator, 9, "created", 100, ["party"]),
        event(creator, 9, "add_tags", 200, ["jazz"]),
        event(unknown_user, 9, "add_tags", 250, ["jazz"]),
        event(creator, 9, "remove_tags", 300, ["jazz"]),
        *[event(1, 9, "like", timestamp) for timestamp in (150, 150, 160)],
        *[event(2, 9, "like", timestamp) for timestamp in (199, 200, 300)],
        *[event(user_id, 9, "like") for user_id in (3, creator, unknown_user)],
        event(1, 404, "like"),
    ]
    snapshot = [user(user_id, categories="art") for user_id in (1, 2, 3, creator)]
    updates = [user(2, categories="ice;jazz"), user(3, categories=None)]
    data_dir = write_dataset(
        tmp_path, activity_log=events, site_users=snapshot, user_updates=updates
    )
    assert sorted(query(spark, data_dir).collect()) == expected


def test_like_bursts_use_sixty_second_window_and_ignore_duplicate_likes(spark):
    start = 3600 - 10
    events = [
        event(user_id, video, "like", start + video)
        for user_id in (1, 2)
        for video in range(19)
    ]
    events += [
        event(1, 19, "like", start + 59),
        event(2, 19, "like", start + 60),
        event(1, 0, "like", DAY),
    ]
    events += [event(3, 0, "like")] * 30
    assert accounts.find_like_bursts(
        create_df(spark, events, ACTIVITY_LOG)
    ).collect() == [(1, 20, utc_datetime(start), 21)]


def test_seven_day_rolling_window_uses_calendar_days(spark):
    events_df = create_df(
        spark, [event(1, 1, "like", day * DAY) for day in (0, 6, 7, 20)], ACTIVITY_LOG
    )
    trend = sorted(engagement.daily_like_trend(events_df).collect())
    assert [(row.likes_7d, row.likes_to_date) for row in trend] == [
        (1, 1),
        (2, 2),
        (2, 3),
        (1, 4),
    ]


def test_creators_with_equal_fan_counts_share_a_rank(spark):
    events = [
        event(creator, video, "created")
        for creator, video in [(1, 10), (1, 11), (2, 20), (3, 30)]
    ]
    events += [
        event(user_id, video, "like")
        for user_id, video in [(7, 10), (7, 11), (8, 20), (3, 30)]
    ]
    ranked_df = creators.rank_creators(create_df(spark, events, ACTIVITY_LOG))
    assert sorted(ranked_df.collect()) == [
        (1, 2, 2, 1, 1),
        (2, 1, 1, 1, 1),
        (3, 1, 0, 0, 3),
    ]


def test_similar_audiences_use_inclusive_threshold_and_include_identical_audiences(
    spark,
):
    likers = {1: range(6), 2: range(6), 3: range(2, 8), 4: range(5, 11), 5: range(4)}
    events_df = create_df(
        spark,
        [
            event(user_id, video, "like")
            for video, user_ids in likers.items()
            for user_id in user_ids
        ],
        ACTIVITY_LOG,
    )
    assert sorted(audiences.find_similar_audiences(events_df).collect()) == [
        (1, 2, 1.0),
        (1, 3, 0.5),
        (2, 3, 0.5),
    ]


def test_frequent_tag_sets_require_minimum_support_of_five_videos(spark):
    video_tags = [["a", "b", "c"]] * 4 + [["a", "b"]] + [None] * 5
    events_df = create_df(
        spark,
        [
            event(1, video, "created", tags=tag_list)
            for video, tag_list in enumerate(video_tags)
        ],
        ACTIVITY_LOG,
    )
    assert tags.mine_tag_sets(events_df).collect() == [("a;b", 2, 5, 0.5)]


def test_monthly_counts_fall_back_to_older_version_when_overlapping_version_expires(
    spark,
):
    versions = [
        user(
            1,
            country="US",
            effective_start=datetime(2023, 1, 1),
            effective_end=OPEN_END,
        ),
        user(
            1,
            country="UK",
            effective_start=datetime(2023, 1, 20),
            effective_end=datetime(2023, 3, 1),
        ),
        user(
            2,
            country="JP",
            effective_start=datetime(2023, 3, 2),
            effective_end=OPEN_END,
        ),
    ]
    counts_df = user_history.count_users_by_month(create_df(spark, versions, DIM_USER))
    assert row_multiset(counts_df) == row_multiset(
        (date(2023, month, 1), country, 1)
        for month, country in enumerate(["US", "UK", "US"], 1)
    )


def test_assigns_first_matching_outcome_to_each_change(spark):
    cases = [
        (1, 500, 1, "duplicate"),
        (1, 400, 1, "late"),
        (1, 900, 1, "duplicate"),
        (1, 900, 1, "in_order"),
        (1, 600, 1, "in_order"),
        (1, 700, 2, "late"),
        (2, -1, 1, "rejected"),
        (2, 100, 2, "new_user"),
    ]
    changes = [
        user(user_id, seq=seq, timestamp=timestamp, load_no=load_no)
        for seq, (user_id, timestamp, load_no, _) in enumerate(cases)
    ]
    dim_user_df = create_df(
        spark,
        [user(1, effective_start=utc_datetime(500), effective_end=OPEN_END)],
        DIM_USER,
    )
    outcomes = sorted(
        user_history.compute_change_outcomes(
            create_df(spark, changes, USER_CHANGE), dim_user_df
        ).collect()
    )
    assert [row.outcome for row in outcomes] == [case[-1] for case in cases]
