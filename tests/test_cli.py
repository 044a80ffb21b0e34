"""Tests for the CLI commands on raw input files. All test data is synthetic."""

import json
import os

import pytest

from tests.support import (
    utc_datetime,
    row_multiset,
    event,
    create_df,
    write_landing_files,
    write_file,
)
from vidlake.catalog import all_queries
from vidlake.cli import main
from vidlake.plans.warehouse import Warehouse
from vidlake.schemas import ACTIVITY_LOG, USER_FIELDS
from vidlake.streaming.popularity import like_rate_table


@pytest.fixture
def user_files(tmp_path):
    header = ",".join(USER_FIELDS) + "\r"
    snapshot = [
        "1,Ann,Lee,a@example.test,UK,1,art\r",
        "2,Bo,Ito,b@example.test,JP,0,jazz\r",
        "3,Cy,,c,ZZ,2,\r",
    ]
    updates = [
        "1,Ann,Lee,broken,UK,1,ice",
        "2,Bo,Old,b@example.test,JP,0,ice",
        '2,Bo,"Ito, Jr.",b@example.test,JP,0,',
    ]
    return write_file(tmp_path / "users.csv", header, *snapshot), write_file(
        tmp_path / "new.csv", header, *updates
    )


@pytest.fixture
def event_file(tmp_path):
    return write_file(
        tmp_path / "events.jsonl",
        '{"user_id":3,"video_id":9,"event":"created","timestamp":500,"tags":["ice"]}',
        '{"events":[{"user_id":1,"video_id":9,"event":"like","timestamp":2500},{"user_id":"2","event":"like"}]}',
        *['{"user_id":2,"video_id":9,"event":"like","timestamp":1500}'] * 2,
    )


def test_merge_users_keeps_last_valid_row_and_does_not_overwrite_output(
    spark, user_files, tmp_path
):
    command = ["merge-users", *user_files, f"{tmp_path}/out"]
    assert main(command) == 0
    merged_df = spark.read.parquet(f"{tmp_path}/out/users").select(
        "id", "lname", "categories"
    )
    assert row_multiset(merged_df) == row_multiset(
        [(1, "Lee", "art"), (2, "Ito, Jr.", None)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected").select(
        "source", "id", "failed_rules"
    )
    assert row_multiset(rejected_df) == row_multiset(
        [
            ("snapshot", "3", "country,email,lname,subscription"),
            ("update", "1", "email"),
        ]
    )
    with pytest.raises(FileExistsError):
        main(command)


def test_non_integer_id_is_rejected_with_raw_value(spark, tmp_path):
    files = [
        write_file(
            tmp_path / name, ",".join(USER_FIELDS), "u7,Ann,Lee,a@example.test,UK,1,"
        )
        for name in "ab"
    ]
    assert main(["merge-users", *files, f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/users").isEmpty()
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/out/rejected").select("id", "failed_rules")
    ) == {("u7", "id"): 2}


@pytest.mark.parametrize(
    "has_schema", [False, True], ids=["seven columns", "own schema"]
)
@pytest.mark.parametrize(
    "command", ["stage 1 --undated", "load 1 --changed-at 500", "watch-loads --undated"]
)
def test_loads_user_files_with_alternate_schemas(spark, tmp_path, command, has_schema):
    subcommand, *options = command.split()
    load_dir = tmp_path / "landing" / "1"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    fields = dict(
        zip(USER_FIELDS, ["1", "Ann", "Lee", "a@example.test", "US", "1", "art"])
    )
    if has_schema:
        fields = dict(reversed(fields.items()))
        schema = [
            {"name": field, "type": "INTEGER" if field == "subscription" else "STRING"}
            for field in fields
        ]
        write_file(tmp_path / "schemas" / "users.json", json.dumps(schema))
        options += ["--schemas", f"{tmp_path}/schemas"]
    write_landing_files(load_dir, user_times=[], video_times=[600])
    os.utime(
        write_file(
            load_dir / "users" / "users.csv",
            ",".join(fields),
            ",".join(fields.values()),
        ),
        (500, 500),
    )
    assert (
        main(
            [
                subcommand,
                str(load_dir.parent if subcommand == "watch-loads" else load_dir),
                warehouse.root,
                *options,
            ]
        )
        == 0
    )
    if subcommand == "stage":
        assert (
            spark.read.parquet(f"{warehouse.root}/staging/users").first().fname == "Ann"
        )
    else:
        assert warehouse.users.read().select(
            "id", "fname", "effective_start"
        ).collect() == [(1, "Ann", utc_datetime(500))]


def test_validate_events_rerun_overwrites_output_unless_input_is_missing(
    spark, event_file, tmp_path
):
    for _ in range(2):
        assert main(["validate-events", event_file, f"{tmp_path}/out"]) == 0
    with pytest.raises(FileNotFoundError):
        main(["validate-events", f"{tmp_path}/mistyped/*.jsonl", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out").select("user_id", "tags")
    assert row_multiset(output_df) == row_multiset(
        [(3, ["ice"]), (1, None), (2, None), (2, None)]
    )


def test_report_writes_three_reports_in_order(spark, event_file, user_files, tmp_path):
    assert main(["report", event_file, *user_files, f"{tmp_path}/out"]) == 0

    def read_report(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}").drop("commit").collect()

    assert sorted(read_report("event_types")) == [("created", 1), ("like", 2)]
    assert read_report("like_rate") == [(1, 1), (2, 1)]
    assert read_report("tag_affinity") == [(1, 1, 0), (2, 0, 1)]


def test_rejected_load_returns_nonzero_exit_code(spark, tmp_path, capsys):
    write_landing_files(tmp_path, user_times=[], video_times=[1])
    assert main(["load", str(tmp_path), f"{tmp_path}/warehouse", "2024-01-01T03"]) == 1
    assert "users: 0 staged" in capsys.readouterr().out


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    create_df(spark, [event(1, 1, "like", 1500)], ACTIVITY_LOG).write.parquet(
        f"{tmp_path}/log"
    )
    assert main(["stream-log", "like-rate", f"{tmp_path}/log", f"{tmp_path}/out"]) == 0
    assert like_rate_table(spark, f"{tmp_path}/out").read().collect() == [(1, 1)]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("validate-log", "out"),
        ("publish-events", "out"),
        ("build-facts", "out/fact_events"),
    ],
)
def test_log_jobs_are_idempotent(spark, tmp_path, command, table):
    create_df(
        spark, [event(1, 1, "like"), event(2, 1, "shared")], ACTIVITY_LOG
    ).write.parquet(f"{tmp_path}/log")
    for _ in range(2):
        assert main([command, f"{tmp_path}/log", f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/{table}").select("user_id").collect() == [
        (1,)
    ]


def test_lists_all_queries_and_writes_query_output(spark, datasets, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        main(
            ["query", "preview_events", datasets["ordinary"], "--output", str(tmp_path)]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 5
