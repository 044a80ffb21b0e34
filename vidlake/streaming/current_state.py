"""Current-state tables for users and tags that tolerate out-of-order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from vidlake.functions.rules import user_change_rules
from vidlake.operators.tagging import get_tag_changes
from vidlake.operators.validation import filter_valid_rows
from vidlake.schemas import USER, USER_FIELDS
from vidlake.sources.dataset import read_table
from vidlake.sources.tables import KeyedTable
from vidlake.streaming.runner import replay_log, replay_rows, upsert_into
from vidlake.workspace import new_scratch_path


def current_users_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``keep_current_users``."""
    return KeyedTable(spark, path, f"{USER}, timestamp BIGINT", keys=["id"])


def keep_current_users(changes: DataFrame, output: str) -> DataStreamWriter:
    """Upsert the latest valid change for each user, by timestamp.

    Ties resolve to the last row of the earliest load, so a replayed change never overwrites the original.
    """
    recency = struct(
        "timestamp", (-col("load_no").cast("bigint")).alias("earliness"), "seq"
    )
    latest = (
        filter_valid_rows(changes, user_change_rules())
        .groupBy("id")
        .agg(max_by(struct(*USER_FIELDS, "timestamp"), recency).alias("state"))
        .select("state.*")
    )
    return upsert_into(current_users_table(changes.sparkSession, output), latest)


def current_tags_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``keep_current_tags``."""
    return KeyedTable(
        spark,
        path,
        "video_id BIGINT, tag STRING, last_added BIGINT",
        keys=["video_id", "tag"],
    )


def keep_current_tags(log: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each video's active tags: those whose latest addition is later than any removal.

    A removed tag is deleted from the table but kept in streaming state, so a late-arriving addition cannot restore it.
    """
    is_added = col("is_on")
    timestamp = col("timestamp")
    latest_changes = (
        get_tag_changes(log)
        .groupBy("video_id", "tag")
        .agg(
            F.max(when(is_added, timestamp)).alias("last_added"),
            F.max(when(~is_added, timestamp)).alias("last_removed"),
        )
    )
    is_removed = isnull("last_added") | (col("last_removed") >= col("last_added"))
    return upsert_into(
        current_tags_table(log.sparkSession, output),
        latest_changes,
        delete_when=is_removed,
    )


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed in load order and return each user's final state."""
    changes = read_table(spark, data_dir, "user_changes")
    output = new_scratch_path(spark, "current-users")
    replay_rows(
        changes, col("load_no"), lambda stream: keep_current_users(stream, output)
    )
    return current_users_table(spark, output).read()


def stream_current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each video's final active tags."""
    output = new_scratch_path(spark, "current-tags")
    replay_log(spark, data_dir, lambda log: keep_current_tags(log, output))
    return current_tags_table(spark, output).read()
