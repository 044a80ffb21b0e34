"""Tests for the models, including data leakage and videos with many tags."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, sort_array

from tests import properties
from tests.support import row_multiset, event, create_df, write_dataset
from vidlake.analytics.communities import find_communities
from vidlake.analytics.estimates import (
    approx_like_delay_quantiles,
    estimate_like_delay_quantiles,
)
from vidlake.models.anomalies import SIGNALS, score_accounts
from vidlake.models.categories import suggest_user_categories
from vidlake.models.forecast import forecast_video_likes
from vidlake.models.segments import segment_users
from vidlake.models.subscription import predict_subscription
from vidlake.operators.tagging import TAG_COUNT_THRESHOLD
from vidlake.schemas import ACTIVITY_LOG

DAY = 86_400


def read_rows(dataset_dir):
    table_names = ["activity_log", "site_users", "user_updates"]
    return {
        name: pq.read_table(dataset_dir / f"{name}.parquet").to_pylist()
        for name in table_names
    }


@pytest.fixture
def with_held_out_users_changed(data_root, tmp_path):
    """Return a factory for paths to the smallest dataset and a copy with held-out users' fields overridden."""

    def build_datasets(**overrides):
        source_dir = data_root / "sf0.001"
        tables = read_rows(source_dir)
        for row in tables["site_users"] + tables["user_updates"]:
            if row["id"] is not None and row["id"] % 5 == 0:
                row.update(overrides)
        return str(source_dir), write_dataset(tmp_path, **tables)

    return build_datasets


def test_held_out_categories_do_not_leak_into_suggestions(
    spark, with_held_out_users_changed
):
    original_dir, modified_dir = with_held_out_users_changed(
        categories="art;unheard of"
    )
    assert row_multiset(suggest_user_categories(spark, original_dir)) == row_multiset(
        suggest_user_categories(spark, modified_dir)
    )


def test_held_out_labels_do_not_leak_into_probabilities(
    spark, with_held_out_users_changed
):
    original_probs, modified_probs = (
        dict(
            predict_subscription(spark, dataset_dir)
            .select("id", "probability")
            .collect()
        )
        for dataset_dir in with_held_out_users_changed(subscription="1")
    )
    assert original_probs.items() <= modified_probs.items()


def test_future_likes_of_held_out_video_do_not_leak_into_forecast(
    spark, tmp_path_factory
):
    def run_forecast(extra_likes):
        events = [
            event(0, video_id, "created", 0, landed=8 * DAY) for video_id in range(20)
        ]
        for day in (0, 1, 7):
            events += [
                event(user_id, video_id, "like", day * DAY)
                for video_id in range(20)
                for user_id in range(video_id)
            ]
        events += [event(100 + i, 10, "like", DAY) for i in range(extra_likes)]
        forecast_df = forecast_video_likes(
            spark, write_dataset(tmp_path_factory.mktemp("log"), activity_log=events)
        )
        return dict(forecast_df.select("video_id", "predicted").collect())

    predictions = run_forecast(extra_likes=0)
    assert predictions == run_forecast(extra_likes=500)
    assert predictions[10] == pytest.approx(20, rel=0.1)


def test_flags_anomalous_account_with_main_signal(spark):
    rng = random.Random(2)
    accounts = [
        {"user_id": user_id, **{signal: rng.randrange(4) for signal in SIGNALS}}
        for user_id in range(300)
    ]
    accounts[7]["extra_emails"] = 200
    schema = ", ".join(f"{name} BIGINT" for name in accounts[0])
    anomalies_df = score_accounts(create_df(spark, accounts, schema)).filter(
        "is_unusual"
    )
    assert anomalies_df.select("user_id", "main_signal").collect() == [
        (7, "extra_emails")
    ]


def communities_of(spark, video_tags):
    tags_df = create_df(
        spark,
        [(i, tag) for i, tags in enumerate(video_tags) for tag in tags],
        "video_id INT, tag STRING",
    )
    members_df = (
        find_communities(tags_df)
        .groupBy("community")
        .agg(sort_array(collect_list("tag")))
    )
    return sorted(row[1] for row in members_df.collect())


def test_disconnected_tag_groups_form_separate_communities(spark):
    assert communities_of(spark, [["a", "b", "c"]] * 3 + [["x", "y"], ["alone"]]) == [
        ["a", "b", "c"],
        ["x", "y"],
    ]


def test_hub_tag_does_not_merge_topic_communities(spark):
    topics = [[f"{topic:02} {n}" for n in range(4)] for topic in range(100)]
    communities = communities_of(
        spark, topics * 10 + [[tag, "hub"] for topic in topics for tag in topic]
    )
    assert [
        [tag for tag in community if tag != "hub"]
        for community in communities
        if community != ["hub"]
    ] == topics


@pytest.mark.parametrize(
    "tags_per_video", [TAG_COUNT_THRESHOLD, TAG_COUNT_THRESHOLD + 1]
)
def test_segments_match_exact_vectors_regardless_of_tag_count(
    spark, tmp_path, tags_per_video
):
    rng = random.Random(5)
    events = []
    for i in range(400):
        tags = [f"{i % 8} {n}" for n in rng.sample(range(70), tags_per_video)]
        events.append(event(-1, i, "created", 0, tags))
        events += [
            event(i, video_id, "like")
            for video_id in rng.sample(range(i % 8, 400, 8), 2)
        ]
    dataset_dir = write_dataset(tmp_path, activity_log=events)
    properties.check_segment_users(
        segment_users(spark, dataset_dir).collect(), dataset_dir, has_signal=False
    )


def test_delay_quantiles_do_not_depend_on_unrelated_video(spark):
    events = [
        event(0, 1, "created", 0, ["a"]),
        *(event(user_id, 1, "like", user_id**2) for user_id in range(1237)),
    ]
    unrelated_event = event(0, 2, "created", 0, [f"tag {i}" for i in range(100)])
    expected, actual = (
        row_multiset(
            estimate_like_delay_quantiles(create_df(spark, rows, ACTIVITY_LOG))
        )
        for rows in (events, [*events, unrelated_event])
    )
    assert expected == actual


def test_delay_quantiles_are_accurate_above_tag_count_threshold(spark, tmp_path):
    rng = random.Random(4)
    many_tags = [f"tag {i}" for i in range(TAG_COUNT_THRESHOLD + 1)]
    events = [
        event(0, 1, "created", 0, many_tags),
        event(0, 2, "created", 0, ["tag 0", "b"]),
    ]
    events += [
        event(user_id, 1, "like", rng.randrange(30 * DAY)) for user_id in range(3001)
    ]
    events += [event(user_id, 2, "like", rng.randrange(DAY)) for user_id in range(1999)]
    dataset_dir = write_dataset(tmp_path, activity_log=events)
    rows = approx_like_delay_quantiles(spark, dataset_dir).collect()
    properties.check_approx_like_delay_quantiles(rows, dataset_dir, has_signal=True)


@pytest.mark.parametrize("query", [segment_users, suggest_user_categories])
def test_user_preferences_include_videos_above_tag_count_threshold(
    spark, data_root, tmp_path, query
):
    tables = read_rows(data_root / "sf0.001")
    for video_id, offset in [(1, 0), (2, 1)]:
        tags = ["art", *[f"tag {i + 60 * offset}" for i in range(TAG_COUNT_THRESHOLD)]]
        tables["activity_log"].append(event(0, video_id, "created", 0, tags))
        tables["activity_log"] += [
            event(user_id, video_id, "like") for user_id in range(0, 300, 2 + offset)
        ]
    dataset_dir = write_dataset(tmp_path, **tables)
    getattr(properties, f"check_{query.__name__}")(
        query(spark, dataset_dir).collect(), dataset_dir, has_signal=False
    )
