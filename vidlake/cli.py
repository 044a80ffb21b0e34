"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vidlake import schemas
from vidlake.catalog import all_queries
from vidlake.functions.rules import USER_PROFILES
from vidlake.plans import (
    event_tables,
    event_validation,
    loads,
    reporting,
    schema_discovery,
    user_files,
)
from vidlake.session import build_session
from vidlake.sources.dataset import read_profiles
from vidlake.sources.lines import create_file_stream_reader
from vidlake.sources.tables import obsolete_folders, overwrite_table
from vidlake.streaming import current_state, dedupe, ingest, popularity, revisions
from vidlake.streaming.runner import run_available_now

_LOG_STREAMS = {
    "dedupe": dedupe.dedupe_events,
    "like-rate": popularity.keep_like_rate,
    "trending": popularity.keep_trending_videos,
    "tags": current_state.keep_current_tags,
    "sessions": revisions.keep_sessions,
    "early-likes": revisions.keep_early_likes,
}

_OPTIONS = {
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted CSV values",
    },
    "--profile": {
        "choices": USER_PROFILES,
        "help": "the rule set that users must pass",
    },
    "--pattern": {"help": "which paths under the landing folder to watch"},
    "--changed-at": {
        "type": int,
        "help": "epoch second of all changes, for user files without a timestamp column",
    },
    "--undated": {
        "action": "store_true",
        "help": "user files have no timestamp column",
    },
    "--schemas": {
        "help": "a folder whose users.json, videos.json or events.json replace the standard layouts"
    },
    "--output": {"help": "write the result here as Parquet"},
    "report": {"choices": list(_LOG_STREAMS)},
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query against a directory of raw tables."""
    df = all_queries()[name](spark, data_dir)
    return overwrite_table(df, output) if output else df


def stream_log(
    spark: SparkSession, report: str, log: str, output: str
) -> DataStreamWriter:
    """Incrementally update a report from new Parquet files in the activity log."""
    return _LOG_STREAMS[report](
        create_file_stream_reader(spark).schema(schemas.ACTIVITY_LOG).parquet(log),
        output,
    )


def stream_affinity(
    spark: SparkSession, log: str, data_dir: str, output: str
) -> DataStreamWriter:
    """Update tag affinity from new log files, using the user profiles in a directory of raw tables."""
    stream = create_file_stream_reader(spark).schema(schemas.ACTIVITY_LOG).parquet(log)
    return revisions.maintain_tag_affinity(
        stream, read_profiles(spark, data_dir), output
    )


def stream_users(spark: SparkSession, changes: str, output: str) -> DataStreamWriter:
    """Update each user's current state from new Parquet files in the change feed."""
    return current_state.keep_current_users(
        create_file_stream_reader(spark).schema(schemas.USER_CHANGE).parquet(changes),
        output,
    )


# Maps each command to its job and CLI arguments. Argument names must match the job's parameter names.
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "query": (run_query, "name data_dir --output"),
    "peek": (schema_discovery.read_inferred, "files"),
    "validate-events": (event_validation.run_event_validation, "files output"),
    "validate-log": (event_validation.run_type_validation, "log output"),
    "quarantine-events": (event_validation.run_event_quarantine, "files quarantine"),
    "merge-users": (
        user_files.run_user_merge,
        "snapshot updates output --profile --multiline",
    ),
    "export-users": (
        user_files.run_user_export,
        "snapshot updates output --profile --multiline",
    ),
    "report": (
        reporting.run_engagement_reports,
        "events snapshot updates output --multiline",
    ),
    "stage": (loads.run_staging, "landing warehouse load --undated --schemas"),
    "load": (loads.run_load, "landing warehouse load --changed-at --schemas"),
    "publish-events": (event_tables.run_publication, "log table"),
    "build-facts": (event_tables.run_fact_build, "log warehouse"),
    "watch-videos": (ingest.watch_videos, "landing output --pattern"),
    "watch-events": (ingest.watch_events, "landing output archive --pattern"),
    "watch-loads": (ingest.watch_loads, "landing warehouse --undated --schemas"),
    "stream-log": (stream_log, "report log output"),
    "stream-affinity": (stream_affinity, "log data_dir output"),
    "stream-users": (stream_users, "changes output"),
    "obsolete": (obsolete_folders, "table"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load was rejected."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{_summary(query)}")
        return 0
    if command == "query" and arguments["name"] not in all_queries():
        parser.error(
            f"unknown query {arguments['name']!r}; 'vidlake list' shows them all"
        )
    job, _ = _COMMANDS[command]
    return _handle_result(job(build_session(f"vidlake {command}"), **arguments))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vidlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_summary(job),
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def _handle_result(
    result: (
        DataFrame
        | dict[str, DataFrame]
        | DataStreamWriter
        | loads.LoadResult
        | list[str]
    ),
) -> int:
    """Run a stream over all available data or print a batch job's result, then return the exit status."""
    if isinstance(result, DataStreamWriter):
        run_available_now(result)
    elif isinstance(result, loads.LoadResult):
        for entity, table in result.tables.items():
            print(f"{entity}: {table.n_rows} staged, {table.n_malformed} malformed")
        print(
            "accepted"
            if result.accepted
            else "refused: users and videos must both have rows"
        )
        return 0 if result.accepted else 1
    elif isinstance(result, list):
        for line in result:
            print(line)
    else:
        for df in result.values() if isinstance(result, dict) else [result]:
            df.show(truncate=40)
    return 0


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
