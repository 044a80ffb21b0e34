"""Tests for the query plans and partition sizes that let jobs scale to large, skewed data."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tests.support import row_multiset, final_plan, run_sql
from vidlake.analytics.affinity import exact_affinity, substring_affinity, tag_affinity
from vidlake.analytics.audiences import generate_candidate_pairs
from vidlake.models.recommendations import recommend
from vidlake.operators import overlaps
from vidlake.operators.events import like_pairs
from vidlake.operators.graphs import pagerank
from vidlake.operators.intervals import lookup_at
from vidlake.operators.joins import fan_out_join, skew_join
from vidlake.operators.ordered import first_per_key, with_lag_lead, with_row_number
from vidlake.operators.overlaps import get_top_overlaps
from vidlake.plans.event_validation import read_valid_events
from vidlake.session import settings
from vidlake.sources.dataset import read_log, read_profiles
from vidlake.sources.replay import restore_recorded_files
from vidlake.workspace import checkpointed, checkpoint_lookup_table, get_shared_folder

N_ROWS = 60_000


@pytest.fixture
def at_scale(spark):
    """Simulate large inputs by disabling auto-broadcast and partition coalescing and lowering the skew threshold."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(N_ROWS, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )


@pytest.fixture
def paired(monkeypatch):
    """Capture the candidate video pairs generated by each heavy-user overlap search."""
    pair_dfs = []

    def spy_fan_out_join(*args):
        pair_dfs.append(fan_out_join(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(overlaps, "fan_out_join", spy_fan_out_join)
    return pair_dfs


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skew_join_splits_hot_key_when_plain_join_does_not(at_scale, skewed):
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("lowest"))

    def get_aggregation_plan(joined_df):
        return final_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") - col("lowest")))
        )

    assert "skew=true" not in get_aggregation_plan(skewed.join(lookup_df, "key"))
    assert "skew=true" in get_aggregation_plan(skew_join(skewed, lookup_df, ["key"]))


def test_facts_are_not_broadcast_despite_small_size_estimate(spark, skewed):
    facts_df = spark.range(1).select(explode(sequence("id", lit(N_ROWS))).alias("key"))
    for condition in (col("id") > 5, col("id") != col("key")):
        assert "BuildLeft" in final_plan(facts_df.join(skewed, "key").filter(condition))
        assert "BuildLeft" not in final_plan(
            skew_join(facts_df, skewed, ["key"]).filter(condition)
        )


def test_window_operators_distribute_hot_key_across_partitions(at_scale, skewed):
    lead_df = with_lag_lead(
        skewed, ["key"], "id", floor(col("id") / 500), following={"next": col("id")}
    )
    assert max_partition_share(lead_df.filter(~col("next").eqNullSafe(-1))) < 0.1
    assert (
        max_partition_share(
            with_row_number(skewed, ["key"], ["id"]).filter("position > 0")
        )
        < 0.2
    )


def test_numbered_rows_are_not_broadcast_or_collapsed_into_one_partition(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(skewed.filter("key = 0"), ["key"], ["id"]).filter(
            "position > 0"
        )
        assert (
            "BuildLeft" not in final_plan(numbered_df)
            and max_partition_share(numbered_df) < 0.6
        )


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        final_plan(first_per_key(skewed, ["key"], ["id"])),
    )


def test_many_to_many_join_output_is_distributed_across_partitions(
    at_scale, spark, skewed
):
    right_df = spark.range(20).select(
        lit(0).cast("bigint").alias("key"), col("id").alias("other")
    )
    assert max_partition_share(fan_out_join(skewed, right_df, ["key"])) < 0.2


def test_lookup_in_long_overlapping_history_is_not_quadratic(spark):
    df = spark.range(N_ROWS).withColumn("key", lit(1))
    history_df = df.selectExpr(
        "key", "id AS first", f"{2 * N_ROWS} - id AS last", "id AS value"
    )
    result_df = lookup_at(df, history_df, ["key"], col("id") + N_ROWS + 1, "found")
    assert result_df.filter(col("found") == N_ROWS - 1 - col("id")).count() == N_ROWS


def test_users_who_like_every_video_do_not_cause_pair_explosion(spark):
    likes_df = spark.range(3 * N_ROWS).selectExpr(
        "id % 3 AS user_id", "id div 3 AS video_id"
    )
    related_df = get_top_overlaps(likes_df, limit=5, min_common=3)
    assert related_df.agg(count("*"), F.max("related_id"), F.min("common")).first() == (
        5 * N_ROWS,
        5,
        3,
    )


def test_skips_heavy_user_search_for_videos_with_larger_overlaps(spark, paired):
    bot_likes_df = (
        spark.range(6 * 1200)
        .filter("hash(id) > 0")
        .selectExpr("-1 - id % 6 AS user_id", "id div 6 AS video_id")
    )
    user_likes_df = spark.range(7 * 1200).selectExpr(
        "id div 42 * 7 + id % 7 AS user_id", "id div 7 AS video_id"
    )
    related_df = get_top_overlaps(
        bot_likes_df.union(user_likes_df), limit=5, min_common=3
    )
    assert related_df.filter("video_id div 6 = related_id div 6").count() == 5 * 1200
    assert paired and all(pairs_df.isEmpty() for pairs_df in paired)


def test_prefix_filtering_limits_candidate_pairs_for_overlapping_bots(spark, paired):
    likes_df = (
        spark.range(16 * 1500)
        .filter("hash(id) > 0")
        .selectExpr("id % 16 AS user_id", "id div 16 AS video_id")
    )
    like_matrix = np.zeros((16, 1500), int)
    like_matrix[tuple(zip(*likes_df.collect()))] = 1
    cooccurrence = like_matrix.T @ like_matrix
    n_co_likes = cooccurrence.sum()
    np.fill_diagonal(cooccurrence, 0)
    expected = [
        (video_id, related_id, cooccurrence[video_id, related_id], rank)
        for video_id, related_ids in enumerate(
            np.argsort(-cooccurrence, kind="stable")[:, :5].tolist()
        )
        for rank, related_id in enumerate(related_ids, 1)
        if cooccurrence[video_id, related_id] >= 3
    ]
    assert row_multiset(
        get_top_overlaps(likes_df, limit=5, min_common=3)
    ) == row_multiset(expected)
    assert sum(pairs_df.count() for pairs_df in paired) < n_co_likes / 3


def test_bot_only_overlap_generates_no_candidate_pairs(spark):
    user_id_expr = "if(id % 7 < 4, -1 - id % 7, id) AS user_id"
    assert generate_candidate_pairs(
        spark.range(7 * 2000).selectExpr(
            user_id_expr, "id div 7 AS video_id", "7L AS size"
        )
    ).isEmpty()


def test_recommend_avoids_pair_explosion_from_bots(spark):
    likes_df = (
        spark.range(16 * 8000)
        .filter("hash(id) > 0")
        .selectExpr("id % 16 AS user_id", "id div 16 AS video_id")
    )
    assert (
        recommend(likes_df, spark.range(16).toDF("user_id"), circles_per_user=2).count()
        == 160
    )


def test_lookup_table_with_few_large_rows_is_not_broadcast(
    at_scale, spark, skewed, monkeypatch
):
    monkeypatch.setattr("vidlake.workspace.MAX_BROADCAST_BYTES", 10_000)
    for length, is_broadcast in [(10, True), (10_000, False)]:
        lookup_df = checkpoint_lookup_table(
            spark.range(3).selectExpr(
                "id AS key", f"array(repeat(id, {length})) AS texts"
            )
        )
        assert (
            "Broadcast" in final_plan(skewed.limit(9).join(lookup_df, "key"))
        ) == is_broadcast


def test_log_is_scanned_once_with_nested_schema_pruning(spark, datasets):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (read_schema,) = re.findall(
            r"ReadSchema: (.*)",
            final_plan(like_pairs(read_log(spark, datasets["ordinary"]))),
        )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "user_id",
        "video_id",
        "event",
        "events",
    }


def test_tag_affinity_avoids_python_udfs_cross_joins_and_broadcasts(
    at_scale, spark, datasets
):
    plan = final_plan(tag_affinity(spark, datasets["ordinary"]))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)


def test_tag_affinity_avoids_collect_aggregates_for_hot_video(spark, skewed):
    event_type_col = (
        when(col("id") % 2 == 0, "created").otherwise("like").alias("event")
    )
    log_df = skewed.select(col("id").alias("user_id"), event_type_col).selectExpr(
        "*",
        "1L AS video_id",
        "0L AS timestamp",
        "array(string(user_id)) AS tags",
        "'' AS comment",
    )
    report_df = exact_affinity(
        log_df, log_df.selectExpr("user_id", "'2' AS categories")
    ).agg(F.sum("count_same"))
    assert "collect_" not in final_plan(report_df)
    assert report_df.collect() == [(N_ROWS / 2,)]


def test_large_tag_array_is_not_scanned_per_like(spark):
    log_df = spark.range(N_ROWS).selectExpr(
        "id AS user_id",
        "1L AS video_id",
        "if(id = 0, 'created', 'like') AS event",
        "0L AS timestamp",
        "if(id = 0, transform(sequence(1, 20000), n -> 'tag ' || n), null) AS tags",
        "'' AS comment",
    )
    profiles_df = spark.range(N_ROWS).selectExpr(
        "id AS user_id", "array('tag 7', '1999', 'art')[id % 3] AS categories"
    )
    exact_df, substring_df = (
        affinity_func(log_df, profiles_df).agg(F.sum("count_same"))
        for affinity_func in (exact_affinity, substring_affinity)
    )
    assert "arrays_overlap" not in final_plan(exact_df)
    assert (exact_df.first()[0], substring_df.first()[0]) == (
        N_ROWS / 3 - 1,
        2 * N_ROWS / 3 - 1,
    )


@pytest.mark.parametrize("long_lists", [1, 8, 100_000])
def test_tag_affinity_is_independent_of_hot_video_threshold(
    spark, datasets, long_lists
):
    dataset_dir = datasets["awkward"]
    result_df = exact_affinity(
        read_log(spark, dataset_dir), read_profiles(spark, dataset_dir), long_lists
    )
    assert row_multiset(result_df) == row_multiset(
        run_sql(dataset_dir, "tag_affinity")[1]
    )


def test_event_files_are_validated_without_shuffle(spark, datasets):
    plan = final_plan(
        read_valid_events(
            spark, restore_recorded_files(spark, datasets["ordinary"], "events")
        )
    )
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(10)
    for _ in range(8):
        df = checkpointed(df.join(df.select("id"), "id"))
    assert (
        df.count() == 10
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_single_common_liker_gives_large_audiences_low_overlap_upper_bound(spark):
    exclusive_likes_df = spark.range(1, 149).selectExpr(
        "id AS user_id", "if(id < 60, 1L, 2L) AS video_id"
    )
    likes_df = exclusive_likes_df.union(
        spark.range(1, 3).selectExpr("0L", "id")
    ).selectExpr("*", "30 + 30 * video_id AS size")
    unrelated_likes_df = spark.range(1, 149).selectExpr(
        "id", "explode(sequence(1000 * id, 1001 * id + 1))", "1L"
    )
    (pair,) = generate_candidate_pairs(likes_df.union(unrelated_likes_df)).collect()
    assert 1 <= pair.at_best < pair.both_sizes / 3


def test_candidate_pairs_are_independent_of_large_audience_threshold(
    spark, monkeypatch
):
    likes_df = (
        spark.range(900)
        .filter("hash(id) > 0")
        .selectExpr("id % 30 AS user_id", "id div 30 AS video_id")
    )
    likes_df = likes_df.selectExpr("*", "count(*) OVER (PARTITION BY video_id) AS size")
    expected = row_multiset(generate_candidate_pairs(likes_df))
    monkeypatch.setattr("vidlake.analytics.audiences.LARGE_AUDIENCE", 15)
    assert expected and row_multiset(generate_candidate_pairs(likes_df)) == expected


def test_pagerank_does_not_broadcast_scores(at_scale, spark, checkpoints):
    pagerank(
        spark.range(6).selectExpr(
            "id AS source", "(id + 1) % 6 AS target", "1 AS weight"
        ),
        damping=0.1,
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df, _ in checkpoints
        if "mass" in df.columns
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)
