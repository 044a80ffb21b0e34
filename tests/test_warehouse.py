"""Tests for warehouse loads and dimensions: late-arriving changes, key repair and idempotency. Data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import OPEN_END, utc_datetime, row_multiset, event, create_df, user
from vidlake.operators.dimensions import compact_versions, feed_precedence
from vidlake.plans.event_tables import (
    daily_events,
    publish_increment,
    write_event_facts,
)
from vidlake.plans.maintenance import repair_creator_keys
from vidlake.plans.warehouse import Warehouse
from vidlake.schemas import ACTIVITY_LOG, USER_CHANGE, VIDEO
from vidlake.sources.dataset import read_table

DAY = 86_400


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


def merge(warehouse, **timestamps_by_name):
    changes = [
        user(1, fname=name, timestamp=ts, load_no=1)
        for name, ts in timestamps_by_name.items()
    ]
    warehouse.merge_users(
        create_df(warehouse.spark, changes, USER_CHANGE), feed_precedence()
    )


def upload(warehouse, *timestamps):
    rows = [
        (ts, "Clip", "https://example.test/v", str(ts), "1", 0) for ts in timestamps
    ]
    warehouse.append_videos(create_df(warehouse.spark, rows, VIDEO))


def list_files(directory):
    return sorted(
        str(path.relative_to(directory)) for path in directory.rglob("[!.]*.*")
    )


def test_merge_splits_history_on_late_change_and_ignores_replays_and_ties(warehouse):
    merge(warehouse, A=100)
    merge(warehouse, C=300, D=400)
    original_keys = set(warehouse.users.read().select("fname", "user_key").collect())
    merge(warehouse, B=200)
    merge(warehouse, B=200, X=300)
    users = warehouse.users.read()
    assert sorted(
        users.select("fname", "effective_start", "effective_end", "is_active").collect()
    ) == [
        ("A", utc_datetime(100), utc_datetime(200), False),
        ("B", utc_datetime(200), utc_datetime(300), False),
        ("C", utc_datetime(300), utc_datetime(400), False),
        ("D", utc_datetime(400), OPEN_END, True),
    ]
    assert original_keys < set(users.select("fname", "user_key").collect())


def test_video_creator_key_is_unchanged_until_repaired(spark, warehouse, tmp_path):
    merge(warehouse, A=100, C=300)
    upload(warehouse, 50, 250, 300)
    merge(warehouse, B=200)
    upload(warehouse, 50, 250, 300)
    users = warehouse.users.read()
    videos = warehouse.videos.read()
    user_keys = dict(users.select("fname", "user_key").collect())
    assert row_multiset(videos.select("id", "creator_key")) == row_multiset(
        [(50, None), (250, user_keys["A"]), (300, user_keys["C"])]
    )

    assert repair_creator_keys(videos, users, f"{tmp_path}/repaired").collect() == [
        (250, 1, user_keys["A"], user_keys["B"])
    ]
    repaired = spark.read.parquet(f"{tmp_path}/repaired").select(videos.columns)
    assert row_multiset(repaired.drop("creator_key")) == row_multiset(
        videos.drop("creator_key")
    )
    assert repair_creator_keys(repaired, users, f"{tmp_path}/repaired").isEmpty()


def test_compact_versions_is_idempotent(spark, datasets):
    stored_users = read_table(spark, datasets["ordinary"], "stored_users")
    compacted = compact_versions(stored_users).checkpoint()
    assert (
        compacted.agg(F.sum("n_versions")).first()[0]
        == stored_users.count()
        > compacted.count()
    )
    assert compact_versions(compacted.drop("n_versions")).count() == compacted.count()


def test_publish_writes_only_partitions_with_new_events(spark, tmp_path):
    table = daily_events(spark, str(tmp_path))
    first = [event(1, 1, "like", 5), event(1, 1, "like", DAY + 5, tags=[None])]
    second = [*first, event(2, 1, "like", 6, landed=9 * DAY)]
    for increment in (first, second, second):
        publish_increment(table, create_df(spark, increment, ACTIVITY_LOG))
    assert table.read().count() == 3
    assert sorted(
        str(path.relative_to(tmp_path))
        for path in tmp_path.glob("commit=*/event_date=*")
    ) == [
        "commit=0/event_date=1970-01-01",
        "commit=0/event_date=1970-01-02",
        "commit=1/event_date=1970-01-01",
    ]


def test_fact_table_rebuild_is_idempotent(spark, warehouse):
    merge(warehouse, A=100)
    log = create_df(
        spark, [event(1, 1, "like", 99), event(1, 1, "like", 100)], ACTIVITY_LOG
    )
    for _ in range(2):
        write_event_facts(warehouse, log)
    facts = spark.read.parquet(f"{warehouse.root}/fact_events").select(
        "event_time", "user_key"
    )
    assert row_multiset(facts) == row_multiset(
        [
            (utc_datetime(99), None),
            (utc_datetime(100), warehouse.users.read().first().user_key),
        ]
    )
