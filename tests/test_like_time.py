"""Tests that point-in-time lookups for likes avoid unnecessary intermediate rows."""

import random

from pyspark.sql.functions import col, lit

from tests.support import row_multiset, event, create_df
from vidlake.analytics import affinity
from vidlake.operators import intervals
from vidlake.schemas import ACTIVITY_LOG


def spy_on_first_args(monkeypatch, module, name):
    original_func = getattr(module, name)
    first_args = []

    def spy(df, *args):
        first_args.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, name, spy)
    return first_args


def test_prunes_most_unmatched_categories_before_lookup(spark, monkeypatch):
    probe_dfs = spy_on_first_args(monkeypatch, affinity, "lookup_at")
    categories = ";".join(f"tag {i}" for i in range(200))
    profiles_df = create_df(
        spark,
        [(user_id, categories) for user_id in (1, 8, 9)],
        "user_id BIGINT, categories STRING",
    )
    events = [
        event(creator_id, 5, "created", 10, ["tag 1", "tag 2"])
        for creator_id in (None, 8, 9)
    ]
    events += [event(user_id, 5, "like", ts) for user_id in (1, 8, 9) for ts in (9, 10)]
    events += [
        event(1, 5, "like", 10, comment=""),
        event(None, 6, "created", 10),
        event(1, 6, "like", 10),
    ]
    assert affinity.affinity_at_like_time(
        create_df(spark, events, ACTIVITY_LOG), profiles_df
    ).collect() == [(1, 2, 2)]
    assert probe_dfs[0].count() < 60


def test_many_lookups_in_long_history_search_only_interval_boundaries(
    spark, monkeypatch
):
    searched_dfs = spy_on_first_args(monkeypatch, intervals, "_search_blocks")
    rng = random.Random(1)
    interval_rows = [
        (1, first, first + rng.randrange(600), rng.randrange(99))
        for first in rng.sample(range(25_000), 70)
    ]
    interval_rows.append((1, 29_000, 2**63 - 1, 7))
    history_df = create_df(
        spark, interval_rows, "key INT, first BIGINT, last BIGINT, value BIGINT"
    )
    result_df = intervals.lookup_at(
        spark.range(30_000).withColumn("key", lit(1)),
        history_df,
        ["key"],
        col("id"),
        "found",
    )
    matching_values = [
        [value for _, first, last, value in interval_rows if first <= ts <= last]
        for ts in range(30_000)
    ]
    assert row_multiset(result_df.drop("key")) == row_multiset(
        enumerate(max(values, default=None) for values in matching_values)
    )
    assert searched_dfs[0].count() <= 2 * len(interval_rows)
