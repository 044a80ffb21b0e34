"""Tests for streaming jobs, including recovery from mid-batch failures. File contents are synthetic."""

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    utc_datetime,
    row_multiset,
    event,
    create_df,
    write_landing_files,
    run_sql,
    stopping_before,
    user,
    write_dataset,
    write_file,
)
from vidlake.plans.warehouse import Warehouse
from vidlake.schemas import ACTIVITY_LOG, USER_CHANGE
from vidlake.session import ROCKSDB_SETTINGS, settings
from vidlake.sources.tables import AppendTable
from vidlake.streaming import (
    current_state,
    dedupe,
    ingest,
    popularity,
    revisions,
    runner,
)
from vidlake.streaming.runner import for_each_batch, replay_rows, run_available_now

DAY = 86_400
T = 100 * DAY


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commit_file in sorted((output / "_checkpoint" / "commits").glob("[0-9]*"))[-1:]:
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        commit_file.unlink()


@pytest.fixture
def stream(spark, tmp_path):
    """Return a function that runs a job once per batch, replaying the previous batch on each restart."""

    def run(job, *batches, schema=ACTIVITY_LOG):
        source = f"{tmp_path}/source"
        output = tmp_path / "output"
        for rows in batches:
            create_df(spark, rows, schema).coalesce(1).write.parquet(
                source, mode="append"
            )
            delete_last_commit(output)
            run_available_now(
                job(spark.readStream.schema(schema).parquet(source), str(output))
            )
        return str(output)

    return run


def source_rows_read(spark, base_dir, job, *batches):
    """Run a job once per batch of log rows and return the input row count of each run."""
    counts = []
    for rows in batches:
        create_df(spark, rows, ACTIVITY_LOG).coalesce(1).write.parquet(
            f"{base_dir}/source", mode="append"
        )
        log = spark.readStream.schema(ACTIVITY_LOG).parquet(f"{base_dir}/source")
        query = runner.start(job(log, f"{base_dir}/output").trigger(availableNow=True))
        query.awaitTermination()
        counts.append(sum(progress.numInputRows for progress in query.recentProgress))
    return counts


def test_replay_emits_ordered_batches_with_reduced_shuffle_partitions(spark, tmp_path):
    conf_key = "spark.sql.shuffle.partitions"
    batches = []

    def record_batch(batch_df, _batch_id):
        batches.append(sorted(row.id for row in batch_df.collect()))
        assert (
            int(batch_df.sparkSession.conf.get(conf_key))
            == spark.sparkContext.defaultParallelism
        )

    with settings(spark, {conf_key: "2000"}):
        replay_rows(
            spark.range(6),
            col("id"),
            lambda df: for_each_batch(df, str(tmp_path), record_batch),
        )
        assert spark.conf.get(conf_key) == "2000"
    assert batches == [[0, 1], [2, 3], [4, 5]]


def test_like_rate_deduplicates_and_buckets_late_likes_by_event_time(spark, stream):
    first = [event(1, 1, "like", 1500), event(2, 1, "like", 10**13, landed=1500)]
    second = [event(1, 1, "like", 1500, landed=T), event(3, 1, "like", 1999, landed=T)]
    output = stream(popularity.keep_like_rate, first, second)
    assert row_multiset(
        popularity.like_rate_table(spark, output).read()
    ) == row_multiset([(1, 2), (10**10, 1)])


def test_late_and_future_dated_events_are_flagged_without_data_loss(spark, stream):
    first = [event(1, 1, "like", T), event(2, 1, "like", 9 * T, landed=T)]
    second = [
        event(1, 1, "like", T, landed=T + DAY - 1),
        event(3, 1, "like", T - DAY + 1, landed=T),
    ]
    third = [event(1, 1, "like", T, landed=T + DAY)]
    arrivals = dedupe.arrivals_table(
        spark, stream(dedupe.dedupe_events, first, second, third)
    ).read()
    assert row_multiset(arrivals.select("user_id", "is_timely")) == row_multiset(
        [(1, True), (3, True), (2, False), (1, False)]
    )


def test_late_and_tied_changes_do_not_overwrite_current_user(spark, stream):
    first = [
        user(1, fname="Kept", timestamp=200, load_no=1),
        user(2, timestamp=100, load_no=1),
    ]
    second = [user(1, timestamp=ts, load_no=2) for ts in (100, 200)]
    second.append(user(2, categories=None, timestamp=101, load_no=2))
    output = stream(current_state.keep_current_users, first, second, schema=USER_CHANGE)
    users = current_state.current_users_table(spark, output).read()
    assert row_multiset(users.select("id", "fname", "categories")) == row_multiset(
        [(1, "Kept", "art"), (2, "Ann", None)]
    )


def test_late_add_does_not_restore_removed_tag(spark, stream):
    batches = [
        ("created", 100, ["a", "b"]),
        ("remove_tags", 300, ["a"]),
        ("add_tags", 300, ["a", "b"]),
    ]
    output = stream(
        current_state.keep_current_tags, *[[event(1, 1, *batch)] for batch in batches]
    )
    assert current_state.current_tags_table(spark, output).read().collect() == [
        (1, "b", 300)
    ]


def test_unranked_video_can_enter_trending_in_later_batch(spark, stream):
    first = [event(1, video_id, "like", T) for video_id in range(12)]
    output = stream(
        popularity.keep_trending_videos,
        first,
        [event(2, 11, "like", T + 1), event(1, 5, "like", T + 1)],
    )
    ranking = sorted(
        row[1:]
        for row in popularity.trending_table(spark, output).read().collect()
        if row[0] == utc_datetime(T)
    )
    assert ranking == [
        (1, 11, 2),
        *[(video_id + 2, video_id, 1) for video_id in range(9)],
    ]


def test_late_creation_and_tag_events_update_affinity(spark, stream):
    profiles = create_df(
        spark, [(1, "art"), (2, "art")], "user_id BIGINT, categories STRING"
    )
    first = [event(1, 10, "like"), event(2, 20, "like"), event(9, 20, "created")]
    second = [event(9, 10, "created"), event(2, 20, "created")]
    third = [event(9, 10, "add_tags", tags=["art"])]
    output = stream(
        lambda log, path: revisions.maintain_tag_affinity(log, profiles, path),
        first,
        second,
        third,
    )
    assert revisions.affinity_table(spark, output).read().collect() == [(1, 1, 0)]


def test_likes_join_creation_events_regardless_of_arrival_order(spark, stream):
    created_at = T - 10
    first = [
        event(2, 1, "like", created_at + 50),
        event(1, 1, "like", created_at),
        event(2, 1, "like", created_at + DAY),
    ]
    second = [event(1, 1, "created", created_at, landed=2 * T)]
    third = [event(3, 1, "like", created_at + 20, landed=3 * T)]
    output = stream(revisions.keep_early_likes, first, second, third)
    assert revisions.early_likes_table(spark, output).read().collect() == [
        (1, 1, utc_datetime(created_at), 2, 20)
    ]


def test_late_event_merges_two_sessions(spark, stream):
    first = [
        event(1, 1, "like", T - 1800),
        event(1, 1, "commented", T + 1800),
        event(1, 2, "like", T + 3601),
    ]
    output = stream(
        revisions.keep_sessions, first, [event(1, 2, "like", T, landed=2 * T)]
    )
    assert sorted(revisions.sessions_table(spark, output).read().collect()) == [
        (1, utc_datetime(T - 1800), utc_datetime(T + 1800), 3, 2, 2),
        (1, utc_datetime(T + 3601), utc_datetime(T + 3601), 1, 1, 1),
    ]


def test_late_events_on_many_noncontiguous_days_extend_sessions(spark, stream):
    days = range(0, 5 * (revisions.MAX_TIME_RANGES + 4), 5)
    batches = [
        [event(1, 1, "like", day * DAY + offset) for day in days] for offset in (0, 60)
    ]
    sessions = revisions.sessions_table(
        spark, stream(revisions.keep_sessions, *batches)
    ).read()
    assert row_multiset(sessions.select("n_events")) == {(2,): len(days)}


def test_each_video_file_is_validated_once(spark, tmp_path):
    output = tmp_path / "output"
    for prefix, timestamps in [("a-", [1, 2]), ("b-", [2])]:
        write_landing_files(
            tmp_path, user_times=[], video_times=timestamps, prefix=prefix
        )
        delete_last_commit(output)
        run_available_now(ingest.watch_videos(spark, f"{tmp_path}/videos", str(output)))
    assert row_multiset(spark.read.parquet(str(output)).select("id")) == {
        (1,): 1,
        (2,): 2,
    }


@pytest.mark.parametrize(
    "stop_before",
    ["/quarantine/", "b é.jsonl"],
    ids=["between the tables", "in archiving"],
)
def test_event_files_are_ingested_once_and_archived_after_commit(
    spark, tmp_path, stop_before
):
    landing = tmp_path / "landing"
    archive = tmp_path / "archive"
    output = f"{tmp_path}/output"
    file_names = ["a.jsonl", "b é.jsonl", "c.jsonl"]
    for name in [*file_names, "d.jsonl.tmp"]:
        write_file(
            landing / name,
            '{"user_id":1,"video_id":1,"event":"like","timestamp":1}',
            "cut off",
        )

    def run():
        run_available_now(
            ingest.watch_events(spark, str(landing), output, str(archive))
        )

    with stopping_before(stop_before), pytest.raises(StreamingQueryException):
        run()
    assert (landing / "b é.jsonl").exists()
    run()
    for table in ingest.event_output_tables(spark, output):
        assert row_multiset(table.read().select("file_name")) == {
            (name,): 1 for name in file_names
        }
    assert sorted(path.name for path in archive.iterdir()) == file_names
    assert [path.name for path in landing.iterdir()] == ["d.jsonl.tmp"]


def test_month_old_files_are_ingested_once_by_every_watcher(spark, tmp_path):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for load_no, age in [(1, 0), (2, 30 * DAY)]:
        write_landing_files(
            landing / str(load_no), user_times=[load_no], video_times=[load_no]
        )
        for file in (landing / str(load_no)).rglob("*.*"):
            os.utime(file, (time.time() - age,) * 2)
        run_available_now(
            ingest.watch_videos(
                spark, str(landing), f"{tmp_path}/videos", "*/videos/*.csv"
            )
        )
        run_available_now(
            ingest.watch_events(
                spark,
                str(landing),
                f"{tmp_path}/events",
                f"{tmp_path}/old",
                "*/*/*.jsonl",
            )
        )
        run_available_now(ingest.watch_loads(spark, str(landing), warehouse.root))
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/videos").select("id")
    ) == row_multiset([(1,), (2,)])
    assert (
        ingest.event_output_tables(spark, f"{tmp_path}/events")[1].read().count() == 2
    )
    assert row_multiset(warehouse.videos.read().select("id")) == row_multiset(
        [(1,), (2,)]
    )


def test_empty_event_file_is_archived(spark, tmp_path):
    write_file(tmp_path / "landing" / "empty.jsonl")
    run_available_now(
        ingest.watch_events(
            spark, f"{tmp_path}/landing", f"{tmp_path}/output", f"{tmp_path}/archive"
        )
    )
    assert (tmp_path / "archive" / "empty.jsonl").exists()


def test_watch_loads_quarantines_malformed_lines(spark, tmp_path):
    write_file(tmp_path / "landing" / "7" / "users" / "a.csv", "header", "too,short")
    run_available_now(
        ingest.watch_loads(spark, f"{tmp_path}/landing", f"{tmp_path}/warehouse")
    )
    malformed_lines = ingest.malformed_lines_table(
        spark, f"{tmp_path}/warehouse"
    ).read()
    assert malformed_lines.collect() == [("7", "users", "a.csv", 2, "too,short")]


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    session = spark.newSession()
    for key in ROCKSDB_SETTINGS:
        session.conf.unset(key)
    create_df(session, [event(1, 1, "like")], ACTIVITY_LOG).write.parquet(
        f"{tmp_path}/log"
    )
    log = session.readStream.schema(ACTIVITY_LOG).parquet(f"{tmp_path}/log")
    run_available_now(popularity.keep_like_rate(log, f"{tmp_path}/output"))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output" / "_checkpoint" / "offsets" / "0").read_text()
    )
    assert all(session.conf.get(key, None) is None for key in ROCKSDB_SETTINGS)


def test_late_batch_scans_only_affected_and_adjacent_day_partitions(spark, tmp_path):
    journal = revisions.Journal(spark, str(tmp_path))
    for batch_id, day in enumerate([*range(20), 5]):
        _, days = journal.record(
            create_df(spark, [event(batch_id, 1, "like", day * DAY)], ACTIVITY_LOG),
            batch_id,
        )
    scanned_partitions = sorted(
        "/".join(file.split("/")[-3:-1]) for file in journal.on_days(days).inputFiles()
    )
    assert scanned_partitions == [
        "commit=20/day=5",
        "commit=4/day=4",
        "commit=5/day=5",
        "commit=6/day=6",
    ]


def test_late_tag_updates_affinity_for_likes_in_compacted_batches(
    spark, stream, monkeypatch
):
    monkeypatch.setattr("vidlake.sources.tables.COMMITS_PER_MERGE", 2)
    profiles = create_df(
        spark, [(1, "art"), (2, "golf")], "user_id BIGINT, categories STRING"
    )
    output = stream(
        lambda log, path: revisions.maintain_tag_affinity(log, profiles, path),
        [event(9, 10, "created", tags=["news"]), event(1, 10, "like")],
        [event(2, 10, "like")],
        [event(9, 10, "add_tags", tags=["art"])],
    )
    assert os.path.isdir(f"{output}/likes/_merged/commit=1")
    assert row_multiset(revisions.affinity_table(spark, output).read()) == row_multiset(
        [(1, 1, 0), (2, 0, 1)]
    )


def test_adding_existing_tag_does_not_rescan_likes(spark, stream, monkeypatch):
    original_read_partitions = AppendTable.read_partitions
    scanned_files = []

    def spy_read_partitions(table, *args):
        df = original_read_partitions(table, *args)
        scanned_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(AppendTable, "read_partitions", spy_read_partitions)
    profiles = create_df(spark, [(1, "art")], "user_id BIGINT, categories STRING")
    batches = [event(9, 10, "created", tags=["art"]), event(1, 10, "like")], [
        event(8, 10, "add_tags", tags=["art"])
    ]
    output = stream(
        lambda log, path: revisions.maintain_tag_affinity(log, profiles, path), *batches
    )
    assert revisions.affinity_table(spark, output).read().collect() == [(1, 1, 0)]
    assert scanned_files and not any("/likes/" in file for file in scanned_files)


def test_pending_loads_are_applied_in_order(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    write_landing_files(tmp_path / "landing" / "9", user_times=[100], video_times=[250])
    write_landing_files(
        tmp_path / "landing" / "10", user_times=[200], video_times=[250, 260]
    )

    def run():
        run_available_now(
            ingest.watch_loads(spark, f"{tmp_path}/landing", warehouse.root)
        )

    with stopping_before("/dim_videos/commit=1"), pytest.raises(
        StreamingQueryException
    ):
        run()
    run()
    videos = (
        warehouse.overview()
        .filter("dimension = 'videos'")
        .select("id", "creator_start")
    )
    assert row_multiset(videos) == row_multiset(
        [(250, utc_datetime(100)), (260, utc_datetime(200))]
    )

    commits = sorted(tmp_path.rglob("commit=*"))
    run()
    assert sorted(tmp_path.rglob("commit=*")) == commits


def test_trending_counts_distinct_likers_per_window_without_state_store(spark, stream):
    likes = [
        (1, T + 3 * DAY),
        (1, T),
        (2, T + 20_000),
        (1, T + 40_000),
        (1, T + 1),
        (1, T + DAY),
        (3, -5 * DAY),
    ]
    rows = [event(user_id, 7, "like", ts) for user_id, ts in likes]
    output = stream(popularity.keep_trending_videos, rows[:3], rows[3:])
    window_starts = {
        ts - ts % 10_800 - step * 10_800 for _, ts in likes for step in range(8)
    }
    likers_by_window = {
        start: {user_id for user_id, ts in likes if start <= ts < start + DAY}
        for start in window_starts
    }
    rankings = popularity.trending_table(spark, output).read()
    assert row_multiset(rankings) == row_multiset(
        (utc_datetime(start), 1, 7, len(user_ids))
        for start, user_ids in likers_by_window.items()
    )
    assert not os.path.exists(f"{output}/_checkpoint/state")


def test_affinity_deduplicates_likes_without_state_store(spark, stream):
    profiles = create_df(spark, [(1, "art")], "user_id BIGINT, categories STRING")
    likes = [event(1, 10, "like"), event(1, 10, "like", None)]
    batches = [event(9, 10, "created", tags=["art"]), *likes], [
        *likes,
        event(1, 10, "like", comment=""),
    ]
    output = stream(
        lambda log, path: revisions.maintain_tag_affinity(log, profiles, path), *batches
    )
    assert revisions.affinity_table(spark, output).read().collect() == [(1, 3, 0)]
    assert not os.path.exists(f"{output}/_checkpoint/state")


def test_sessions_deduplicate_events_without_state_store(spark, stream):
    first = [
        event(1, 1, "like", T),
        event(1, 1, "add_tags", T, ["a", "b"]),
        event(1, 2, "Like", T),
    ]
    output = stream(
        revisions.keep_sessions, first, [*first, event(1, 1, "add_tags", T, ["b", "a"])]
    )
    assert revisions.sessions_table(spark, output).read().collect() == [
        (1, utc_datetime(T), utc_datetime(T), 3, 1, 1)
    ]
    assert not os.path.exists(f"{output}/_checkpoint/state")


@pytest.mark.parametrize("n_hashes", [0, 100], ids=["on a busy day", "on a quiet day"])
def test_dedupe_keeps_earliest_arrival_without_state_store(
    spark, stream, monkeypatch, n_hashes
):
    monkeypatch.setattr("vidlake.streaming.journal.MAX_BROADCAST_HASHES", n_hashes)
    monkeypatch.setattr("vidlake.streaming.journal.EVENTS_PER_FILE", 1)
    first = [event(None, 1, None, T, landed=T + delay) for delay in (1, 0)]
    second = [
        event(None, 1, None, T, landed=T + 2),
        event(1, None, None, T, landed=T + 2),
    ]
    output = stream(dedupe.dedupe_events, first, second)
    deduped_events = spark.read.parquet(output).select(
        "user_id", "video_id", "landed_at"
    )
    assert row_multiset(deduped_events) == row_multiset(
        [(None, 1, utc_datetime(T)), (1, None, utc_datetime(T + 2))]
    )
    assert not os.path.exists(f"{output}/_checkpoint/state")


def test_affinity_reads_each_batch_once_and_looks_up_traits_without_journal_scan(
    spark, tmp_path, checkpoints
):
    profiles = create_df(spark, [(1, "art")], "user_id BIGINT, categories STRING")
    batches = [event(9, 10, "created"), event(1, 10, "like")], [
        event(9, 10, "add_tags", tags=["art"])
    ]
    input_counts = source_rows_read(
        spark,
        tmp_path,
        lambda log, path: revisions.maintain_tag_affinity(log, profiles, path),
        *batches,
    )
    assert revisions.affinity_table(spark, f"{tmp_path}/output").read().collect() == [
        (1, 1, 0)
    ]
    assert input_counts == [2, 1]
    assert not any(
        "/journal/" in file for df, _ in checkpoints for file in df.inputFiles()
    )


def test_affinity_is_unaffected_by_duplicate_traits_null_ids_and_tags_on_likes(
    spark, stream
):
    profiles = create_df(
        spark, [(1, "art"), (2, None)], "user_id BIGINT, categories STRING"
    )
    first = [
        event(None, 10, "created", None, [None, "news"]),
        event(2, 20, "created", tags=["art"]),
    ]
    first += [
        event(1, 10, "like", tags=["art"]),
        event(None, 10, "like"),
        event(1, None, "like"),
        event(1, 20, "like"),
    ]
    first += [
        event(2, 10, "like"),
        event(2, 20, "like"),
        event(1, 20, "add_tags"),
        event(9, None, "created"),
    ]
    output = stream(
        lambda log, path: revisions.maintain_tag_affinity(log, profiles, path),
        first,
        first * 2,
    )
    assert row_multiset(revisions.affinity_table(spark, output).read()) == row_multiset(
        [(1, 1, 1), (2, 0, 1)]
    )


def test_sessions_read_each_batch_and_historical_partition_once(
    spark, tmp_path, monkeypatch
):
    original_on_days = revisions.Journal.on_days
    scanned_files = []

    def spy_on_days(journal, days, before=None):
        df = original_on_days(journal, days, before)
        scanned_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(revisions.Journal, "on_days", spy_on_days)
    first = [event(1, 1, "like", T)]
    input_counts = source_rows_read(
        spark,
        tmp_path,
        revisions.keep_sessions,
        first,
        [*first, event(1, 2, "like", T + 60)],
    )
    assert revisions.sessions_table(spark, f"{tmp_path}/output").read().collect() == [
        (1, utc_datetime(T), utc_datetime(T + 60), 2, 2, 2)
    ]
    assert input_counts == [1, 2] and len(scanned_files) == 1


@pytest.mark.parametrize(
    "n_slots", [0, 10_000], ids=["with many slots", "with few slots"]
)
def test_sessions_match_reference_sql_with_invalid_duplicate_and_out_of_order_events(
    spark, tmp_path, stream, monkeypatch, n_slots
):
    monkeypatch.setattr(revisions, "MAX_BROADCAST_SLOTS", n_slots)
    random_choice = random.Random(1).choice
    timestamps = [
        None,
        -1,
        *(T + step * 900 + offset for step in range(-25, 25) for offset in (0, 1)),
    ]
    field_values = [
        [None, 1, 2, 3, 4],
        [None, 1, 2, 3],
        ["like", "commented", None],
        timestamps,
        [None, []],
        [None, ""],
    ]
    events = [event(*map(random_choice, field_values)) for _ in range(300)]
    batches = [[random_choice(events) for _ in range(150)] for _ in range(3)]
    sessions = revisions.sessions_table(
        spark, stream(revisions.keep_sessions, *batches)
    ).read()
    _, expected = run_sql(
        write_dataset(tmp_path, activity_log=sum(batches, [])), "stream_user_sessions"
    )
    assert expected and row_multiset(sessions) == row_multiset(expected)


def test_sessions_recover_from_failure_between_journal_and_output_commits(
    spark, tmp_path
):
    first = [event(1, 1, "like", T), event(1, 1, "like", T + 3600)]
    source_rows_read(spark, tmp_path, revisions.keep_sessions, first)
    with stopping_before("/changes/commit=1"), pytest.raises(StreamingQueryException):
        source_rows_read(
            spark,
            tmp_path,
            revisions.keep_sessions,
            [*first, event(1, 2, "commented", T + 1800)],
        )
    source_rows_read(
        spark, tmp_path, revisions.keep_sessions, [event(None, None, None)]
    )
    assert revisions.sessions_table(spark, f"{tmp_path}/output").read().collect() == [
        (1, utc_datetime(T), utc_datetime(T + 3600), 3, 2, 2)
    ]
