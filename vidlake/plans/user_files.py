"""Jobs that validate and merge the user snapshot and its update file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from vidlake.functions.numbers import parse_integer
from vidlake.functions.rules import Rules, user_rules
from vidlake.operators.users import upsert_users, union_with_source
from vidlake.operators.validation import filter_rejected_rows, filter_valid_rows
from vidlake.schemas import USER, USER_FIELDS
from vidlake.sources.csv_files import read_csv, with_arrival, write_csv
from vidlake.sources.replay import export_user_files
from vidlake.sources.storage import Storage
from vidlake.workspace import new_scratch_path


def read_user_files(
    spark: SparkSession, snapshot: str, updates: str, multiline: bool = False
) -> DataFrame:
    """Read both CSV inputs as strings, adding each row's ``source`` and ``arrival`` order."""
    input_dfs = [
        with_arrival(read_csv(spark, path, multiline)) for path in (snapshot, updates)
    ]
    return union_with_source(*[df.select(*USER_FIELDS, "arrival") for df in input_dfs])


def with_integer_id(df: DataFrame) -> DataFrame:
    """Parse ``id`` as an integer. Unparseable values become null."""
    return df.withColumn("id", parse_integer(col("id")))


def user_file_rules(profile: str) -> Rules:
    """Return a profile's validation rules for rows read as strings, also requiring non-null ids to be integers."""
    rules = user_rules(profile)
    is_null_or_integer = isnull("id") | parse_integer(col("id")).isNotNull()
    return {**rules, "id": rules.get("id", lit(True)) & is_null_or_integer}


def merge_valid_users(df: DataFrame, profile: str) -> DataFrame:
    """Upsert the valid updates into the valid snapshot rows. Invalid updates are ignored."""
    valid_df = with_integer_id(filter_valid_rows(df, user_file_rules(profile)))
    return upsert_users(valid_df, "arrival").select(*USER_FIELDS)


def run_user_merge(
    spark: SparkSession,
    snapshot: str,
    updates: str,
    output: str,
    profile: str = "search",
    multiline: bool = False,
) -> DataFrame:
    """Merge two user CSV inputs into ``output/users`` and write rejected rows to ``output/rejected``.

    Both outputs are Parquet. If either path exists, the job fails before writing anything.
    """
    merged_path = f"{output}/users"
    rejected_path = f"{output}/rejected"
    for path in (merged_path, rejected_path):
        if Storage(spark).exists(path):
            raise FileExistsError(path)
    users_df = read_user_files(spark, snapshot, updates, multiline)
    merge_valid_users(users_df, profile).write.parquet(merged_path)
    filter_rejected_rows(users_df, user_file_rules(profile)).drop(
        "arrival"
    ).write.parquet(rejected_path)
    return spark.read.schema(USER).parquet(merged_path)


def run_user_export(
    spark: SparkSession,
    snapshot: str,
    updates: str,
    output: str,
    profile: str = "strict",
    multiline: bool = False,
) -> DataFrame:
    """Merge two user CSV inputs, export the result as CSV, and read the export back."""
    write_csv(
        merge_valid_users(
            read_user_files(spark, snapshot, updates, multiline), profile
        ),
        output,
    )
    return with_integer_id(read_csv(spark, output, multiline))


def merge_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recorded user files, accepting any email value that contains an address."""
    snapshot_path, updates_path = export_user_files(spark, data_dir)
    return run_user_merge(
        spark,
        snapshot_path,
        updates_path,
        new_scratch_path(spark, "users"),
        multiline=True,
    )


def merge_user_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recorded user files and export them as CSV, requiring the entire email value to be an address."""
    snapshot_path, updates_path = export_user_files(spark, data_dir)
    return run_user_export(
        spark,
        snapshot_path,
        updates_path,
        new_scratch_path(spark, "users"),
        multiline=True,
    )
