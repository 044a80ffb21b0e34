"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidlake.schemas import USER_FIELDS, VIDEO_FIELDS
from vidlake.sources.storage import Storage
from vidlake.sql_definitions import build_query_sql

OPEN_END = datetime(2100, 12, 25, 5, 30)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_EVENT_FIELDS = dict(
    user_id=_LONG,
    video_id=_LONG,
    event=_TEXT,
    timestamp=_LONG,
    tags=pa.list_(_TEXT),
    comment=_TEXT,
)
_PERSON_FIELDS = dict(id=_LONG, fname=_TEXT, lname=_TEXT, email=_TEXT, country=_TEXT)
_USER_FIELDS = dict(seq=_LONG, **_PERSON_FIELDS, subscription=_TEXT, categories=_TEXT)
_VIDEO_FIELDS = dict(id=_LONG, name=_TEXT, url=_TEXT)
_LINE_FIELDS = dict(file_name=_TEXT, line_no=_LONG, line=_TEXT, load_no=_INT)
_TABLE_SCHEMAS = {
    "activity_log": dict(
        **_EVENT_FIELDS, events=pa.list_(pa.struct(_EVENT_FIELDS)), landed_at=_TIME
    ),
    "site_users": _USER_FIELDS,
    "user_updates": _USER_FIELDS,
    "user_changes": dict(**_USER_FIELDS, timestamp=_LONG, load_no=_INT),
    "video_uploads": dict(
        **_VIDEO_FIELDS,
        creation_timestamp=_TEXT,
        creator_id=_TEXT,
        private=_LONG,
        load_no=_INT,
    ),
    "stored_users": dict(
        user_key=_TEXT,
        **_PERSON_FIELDS,
        is_active=pa.bool_(),
        effective_start=_TIME,
        effective_end=_TIME,
    ),
    "stored_videos": dict(
        **_VIDEO_FIELDS,
        creation_timestamp=_TIME,
        creator_id=_LONG,
        creator_key=_TEXT,
        private=_LONG,
    ),
    "user_lines": _LINE_FIELDS,
    "video_lines": _LINE_FIELDS,
    "event_lines": _LINE_FIELDS,
}


def utc_datetime(epoch_seconds):
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def event(
    user_id, video_id, event_type, timestamp=1000, tags=None, comment=None, landed=None
):
    """Return an activity log row. The ingestion time, ``landed``, defaults to the event time."""
    fields = dict(
        user_id=user_id,
        video_id=video_id,
        event=event_type,
        timestamp=timestamp,
        tags=tags,
        comment=comment,
    )
    return {
        **fields,
        "landed_at": utc_datetime(timestamp or 0 if landed is None else landed),
    }


def user(user_id, **overrides):
    """Return a valid synthetic user row with optional field overrides."""
    person = dict(
        id=user_id,
        fname="Ann",
        lname="Lee",
        email=f"u{user_id}@example.test",
        country="US",
    )
    return {
        "seq": user_id or 0,
        **person,
        "subscription": "1",
        "categories": "art",
        **overrides,
    }


def create_df(spark, rows, schema):
    """Build a DataFrame from tuples or dicts, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_dataset(data_dir, **tables):
    """Write the raw tables to Parquet from lists of dicts. Omitted tables are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_file(path, *lines):
    """Write a text file with LF-terminated lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_landing_files(landing_dir, user_times, video_times, prefix=""):
    """Write one landing file per entity for user 1. Each video uses its creation time as its ID."""
    users = [f"1,Ann,Lee,a@example.test,US,1,art,{time}" for time in user_times]
    videos = [f"{time},Clip,https://example.test/v,{time},1,0" for time in video_times]
    write_file(
        landing_dir / "users" / f"{prefix}users.csv",
        ",".join([*USER_FIELDS, "timestamp"]),
        *users,
    )
    write_file(
        landing_dir / "videos" / f"{prefix}videos.csv", ",".join(VIDEO_FIELDS), *videos
    )
    write_file(landing_dir / "events" / f"{prefix}events.jsonl", '{"user_id":1}')


class SimulatedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_before(target_part):
    """Inject a failure just before any commit or move to a path that contains ``target_part``."""
    original_move = Storage.move

    def move_or_fail(storage, source, target):
        if target_part in target:
            raise SimulatedFailure(target)
        original_move(storage, source, target)

    with mock.patch.object(Storage, "move", move_or_fail):
        yield


def run_sql(data_dir, name):
    """Return the column names and rows of a SQL definition or step."""
    types, rows = run_typed_sql(data_dir, name)
    return list(types), rows


def run_typed_sql(data_dir, name):
    """Run a SQL definition in DuckDB and return its Spark column types and rows."""
    with duckdb.connect() as connection:
        for table in _TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(build_query_sql(name))
        types = {
            column: _SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for column, dtype, *_ in cursor.description
        }
        return types, cursor.fetchall()


def sql_records(data_dir, name):
    """Return the rows of a SQL definition or step as dicts."""
    columns, rows = run_sql(data_dir, name)
    return [dict(zip(columns, row)) for row in rows]


def row_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(_normalize_value(row) for row in rows)


def final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return round(value, 9) if isinstance(value, float) else value
