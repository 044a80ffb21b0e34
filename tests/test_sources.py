"""Tests for reading landing files and committing to tables. Malformed lines are synthetic."""

import gzip
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull

from tests.support import (
    SimulatedFailure,
    row_multiset,
    create_df,
    stopping_before,
    write_file,
)
from vidlake.plans.schema_discovery import read_inferred
from vidlake.schemas import RECORDED_LINE
from vidlake.session import settings
from vidlake.sources.lines import number_lines, read_lines, drop_header_lines
from vidlake.sources.replay import restore_files
from vidlake.sources.storage import Storage
from vidlake.sources.tables import (
    COMMITS_PER_SNAPSHOT,
    AppendTable,
    KeyedTable,
    TieredTable,
    obsolete_folders,
    overwrite_table,
)

KEY_VALUE_SCHEMA = "key INT, value STRING"


def read_numbered_lines(spark, pattern):
    return number_lines(read_lines(spark, pattern)).select(
        "file_name", "line_no", "line"
    )


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    line_counts = {"big.csv": 3000, "a b+é%41[1].csv": 200}
    for name, length in line_counts.items():
        write_file(
            tmp_path / name, *[f"{number}\rx\r" for number in range(1, length + 1)]
        )
    write_file(tmp_path / "unfinished.csv.tmp", "ignored")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = row_multiset(read_numbered_lines(spark, f"{tmp_path}/*.csv"))
    assert actual == row_multiset(
        (name, n, f"{n}\rx\r")
        for name, length in line_counts.items()
        for n in range(1, length + 1)
    )


def test_drop_header_lines_drops_only_first_line_of_split_files(spark, tmp_path):
    for name, length in {"big.csv": 3000, "small.csv": 3, "tiny.csv": 1}.items():
        write_file(tmp_path / name, *range(length))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = row_multiset(
            drop_header_lines(read_lines(spark, f"{tmp_path}/*.csv")).select("line")
        )
    assert actual == row_multiset((str(number),) for number in [1, 2, *range(1, 3000)])


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"one\ntwo"))
    assert row_multiset(read_numbered_lines(spark, f"{tmp_path}/*.gz")) == row_multiset(
        [("a.csv.gz", 1, "one"), ("a.csv.gz", 2, "two")]
    )


def test_file_restored_in_chunks_preserves_lines_and_line_numbers(spark, tmp_path):
    lines = [
        ("_a/b:*.csv", line_no, f"line {line_no}")
        for line_no in [2, 3, 10, 11, 25, 10**12]
    ]
    restore_files(
        create_df(spark, [(*line, 1) for line in lines], RECORDED_LINE),
        f"{tmp_path}/out",
        lines_per_piece=10,
    )
    assert len(list(tmp_path.glob("out/*/*/from_line=*"))) == 4
    assert row_multiset(
        read_numbered_lines(spark, f"{tmp_path}/out/*/*.csv").filter("line != ''")
    ) == row_multiset(lines)


def test_infers_csv_and_json_schemas(spark, tmp_path):
    videos_path = write_file(tmp_path / "videos.csv", "id,private", "1,0", "2,1d")
    events_path = write_file(
        tmp_path / "events.jsonl", '{"user_id":1}', '{"tags":["a"]}'
    )
    assert read_inferred(spark, videos_path).dtypes == [
        ("id", "int"),
        ("private", "double"),
    ]
    assert read_inferred(spark, events_path).dtypes == [
        ("tags", "array<string>"),
        ("user_id", "bigint"),
    ]


def test_append_is_idempotent_per_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in ("first try", "second try"):
        table.append(create_df(spark, [(1, value)], KEY_VALUE_SCHEMA), commit=0)
    table.append(create_df(spark, [(2, "next")], KEY_VALUE_SCHEMA))
    assert row_multiset(table.read()) == row_multiset([(1, "first try"), (2, "next")])


def test_overwrite_recovers_from_failure_and_preserves_unrelated_files(spark, tmp_path):
    path = str(tmp_path)
    unrelated_file = tmp_path / "_notes.txt"
    write_file(unrelated_file, "not the job's own")
    overwrite_table(create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), path)
    with pytest.raises(PySparkException):
        overwrite_table(spark.range(9).select((1 / col("id")).alias("key")), path)
    assert row_multiset(spark.read.parquet(path).select("value")) == {("old",): 1}
    overwrite_table(create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), path)
    assert row_multiset(spark.read.parquet(path).select("value")) == {("new",): 1}
    assert unrelated_file.exists()


@pytest.mark.parametrize("stop_before", ["/_replaced/", "/commit=0", "/commit=1"])
def test_interrupted_overwrite_never_mixes_old_and_new_rows(
    spark, tmp_path, stop_before
):
    overwrite_table(create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), str(tmp_path))
    with stopping_before(stop_before), pytest.raises(SimulatedFailure):
        overwrite_table(
            create_df(spark, [(1, "lost")], KEY_VALUE_SCHEMA), str(tmp_path)
        )
    assert len(list(tmp_path.glob("commit=*"))) <= 1
    overwrite_table(create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), str(tmp_path))
    assert row_multiset(spark.read.parquet(str(tmp_path)).select("value")) == {
        ("new",): 1
    }
    assert obsolete_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/_drafts",
        f"{tmp_path}/_replaced",
    ]


def test_partial_commit_is_ignored_and_replaced_on_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    create_df(spark, [(1, "half")], KEY_VALUE_SCHEMA).write.parquet(
        f"{tmp_path}/commit=0"
    )
    assert table.read().isEmpty()
    table.append(
        create_df(spark, [(1, "whole"), (2, "whole")], KEY_VALUE_SCHEMA), commit=0
    )
    assert row_multiset(table.read().select("value")) == {("whole",): 2}


def test_partition_lookup_lists_only_new_commits_even_after_failure(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    original_touch = Storage.touch

    def failing_touch(storage, path):
        if path.endswith("key=2/1"):
            raise SimulatedFailure(path)
        original_touch(storage, path)

    for step in range(3):
        table.append(
            create_df(spark, [(step, "own"), (step + 1, "next")], KEY_VALUE_SCHEMA)
        )
    with mock.patch.object(Storage, "touch", failing_touch), pytest.raises(
        SimulatedFailure
    ):
        table.read_partitions([2])
    assert row_multiset(table.read_partitions([2])) == row_multiset(
        [(2, "own"), (2, "next")]
    )

    table.append(create_df(spark, [(0, "late")], KEY_VALUE_SCHEMA))
    with mock.patch.object(
        Storage, "glob", autospec=True, side_effect=Storage.glob
    ) as mock_glob:
        assert row_multiset(table.read_partitions([0, 9])) == row_multiset(
            [(0, "own"), (0, "late")]
        )
    assert [
        call.args[1] for call in mock_glob.call_args_list if "/commit=" in call.args[1]
    ] == [f"{tmp_path}/commit=3/*"]
    assert row_multiset(table.read_partitions([0], before=3)) == row_multiset(
        [(0, "own")]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 7


def test_tiered_compaction_preserves_rows_in_fewer_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vidlake.sources.tables.COMMITS_PER_MERGE", 3)
    table = TieredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    batches = [
        [(0, f"batch {number}"), (0, "repeated"), (1, "other")] for number in range(14)
    ]
    for batch_id in [*range(10), *range(9, 14)]:
        table.append(
            create_df(spark, batches[batch_id], KEY_VALUE_SCHEMA).coalesce(1), batch_id
        )
        previous_rows = [row for batch in batches[:batch_id] for row in batch[:2]]
        assert row_multiset(
            table.read_partitions([0], before=batch_id)
        ) == row_multiset(previous_rows)
    assert row_multiset(table.read_batch(13)) == row_multiset(batches[13])
    assert row_multiset(table.read_partitions([1])) == {(1, "other"): 14}

    dir_names = [
        "_merged/_merged/commit=8",
        "_merged/commit=11",
        "commit=12",
        "commit=13",
    ]
    active_dirs = {f"{tmp_path}/{name}" for name in dir_names}
    scanned_dirs = {
        urlparse(file).path.rpartition("/key=")[0]
        for file in table.read_partitions([0]).inputFiles()
    }
    assert scanned_dirs == active_dirs
    assert {str(path) for path in tmp_path.rglob("commit=*")} - set(
        obsolete_folders(spark, str(tmp_path))
    ) == active_dirs


@pytest.mark.parametrize(
    "stop_before", ["/_merged/commit=3", "/_merged/_merged/commit=3"]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, stop_before
):
    monkeypatch.setattr("vidlake.sources.tables.COMMITS_PER_MERGE", 2)
    table = TieredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    rows = [(0, str(number)) for number in range(7)]

    def append_batches(*batch_ids):
        for batch_id in batch_ids:
            table.append(
                create_df(spark, [rows[batch_id]], KEY_VALUE_SCHEMA).coalesce(1),
                batch_id,
            )

    with stopping_before(stop_before), pytest.raises(SimulatedFailure):
        append_batches(0, 1, 2, 3, 4)
    assert row_multiset(table.read_partitions([0], before=4)) == row_multiset(rows[:4])
    append_batches(4, 5, 6)
    assert row_multiset(table.read_partitions([0])) == row_multiset(rows)


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {key: "first" for key in range(8)}
    table.create(create_df(spark, expected.items(), KEY_VALUE_SCHEMA))
    initial_df = table.read()
    for step in range(COMMITS_PER_SNAPSHOT + 2):
        changes = {step % 5: f"step {step}", (step + 2) % 5: None}
        table.upsert(
            create_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            delete_when=isnull("value"),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        if step >= COMMITS_PER_SNAPSHOT - 2:
            assert row_multiset(table.read()) == row_multiset(expected.items())
            lookup_keys = create_df(spark, [(key,) for key in range(6)], "key INT")
            assert row_multiset(table.read_matching(lookup_keys)) == row_multiset(
                item for item in expected.items() if item[0] < 6
            )
    assert len(list(tmp_path.glob("snapshots/commit=*"))) == 2
    active_dirs = {str(path) for path in tmp_path.glob("*/commit=*")} - set(
        obsolete_folders(spark, str(tmp_path))
    )
    assert active_dirs == {
        f"{tmp_path}/{name}"
        for name in ("snapshots/commit=15", "changes/commit=16", "changes/commit=17")
    }
    assert row_multiset(initial_df.select("value")) == {("first",): 8}
