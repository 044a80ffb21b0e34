"""The user and video dimension tables, and the jobs that load staged rows into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from vidlake.operators.dimensions import (
    get_changed_user_ids,
    get_creator_ids,
    feed_precedence,
    get_new_videos,
    compute_upserts_from_histories,
    compute_scd2_upserts,
    with_creator_key_from_histories,
)
from vidlake.operators.joins import skew_join
from vidlake.operators.ordered import Order
from vidlake.schemas import DIM_USER, DIM_VIDEO
from vidlake.sources.dataset import read_table
from vidlake.sources.replay import list_load_numbers
from vidlake.sources.tables import AppendTable, KeyedTable
from vidlake.workspace import checkpoint_and_count, new_scratch_path, run_concurrently


class Warehouse:
    """The dimension tables stored under one root directory.

    Every step is idempotent, so a load interrupted at any point can be rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.users = KeyedTable(
            spark, f"{root}/dim_users", DIM_USER, keys=["id", "effective_start"]
        )
        self.videos = AppendTable(spark, f"{root}/dim_videos", DIM_VIDEO)

    def adopt(self, users_df: DataFrame, videos_df: DataFrame) -> None:
        """Bootstrap the dimensions from external data. A dimension that already exists is left unchanged."""

        def bootstrap_videos() -> None:
            if not self.videos.commits():
                self.videos.append(videos_df)

        run_concurrently(
            self.spark, lambda: self.users.create(users_df), bootstrap_videos
        )

    def merge_users(self, changes_df: DataFrame, precedence: Order) -> None:
        """Merge staged changes into the user dimension; ``precedence`` breaks ties within the same second."""
        self.users.upsert(
            compute_upserts_from_histories(
                self.users.read_matching(get_changed_user_ids(changes_df)),
                changes_df,
                precedence,
            )
        )

    def append_videos(self, uploads_df: DataFrame) -> None:
        """Append new, valid staged videos, each with the surrogate key of its creator's version."""
        self._append_new(*self._new_videos(uploads_df))

    def apply_load(
        self, changes_df: DataFrame, uploads_df: DataFrame, precedence: Order
    ) -> None:
        """Apply one staged load. Videos are prepared concurrently but written last to reference new user versions."""
        _, videos_and_count = run_concurrently(
            self.spark,
            lambda: self.merge_users(changes_df, precedence),
            lambda: self._new_videos(uploads_df),
        )
        self._append_new(*videos_and_count)

    def overview(self) -> DataFrame:
        """Union both dimensions into a common schema, resolving each video's creator key."""
        users_df = self.users.read()
        versions_df = users_df.select(
            col("user_key").alias("creator_key"),
            col("effective_start").alias("creator_start"),
        )
        user_overview_df = users_df.select(
            lit("users").alias("dimension"),
            "id",
            col("effective_start").alias("starts_at"),
            col("effective_end").alias("ends_at"),
            col("email").alias("detail"),
        )
        video_overview_df = skew_join(
            self.videos.read(), versions_df, ["creator_key"], "left"
        ).select(
            lit("videos").alias("dimension"),
            "id",
            col("creation_timestamp").alias("starts_at"),
            col("url").alias("detail"),
            "creator_start",
        )
        return user_overview_df.unionByName(video_overview_df, allowMissingColumns=True)

    def _new_videos(self, uploads_df: DataFrame) -> tuple[DataFrame, int]:
        return checkpoint_and_count(get_new_videos(self.videos.read(), uploads_df))

    def _append_new(self, videos_df: DataFrame, n_videos: int) -> None:
        if n_videos:
            self.videos.append(
                with_creator_key_from_histories(
                    videos_df, self.users.read_matching(get_creator_ids(videos_df))
                )
            )


def init_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the shared scratch directory, bootstrapped from the stored dimensions."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.adopt(
        read_table(spark, data_dir, "stored_users"),
        read_table(spark, data_dir, "stored_videos"),
    )
    return warehouse


def build_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load of user changes into the stored user dimension and return its full history."""
    warehouse = init_warehouse(spark, data_dir)
    changes_df = read_table(spark, data_dir, "user_changes")
    for load_no in list_load_numbers(changes_df):
        warehouse.merge_users(
            changes_df.filter(col("load_no") == load_no), feed_precedence()
        )
    return warehouse.users.read()


def preview_user_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the user merge, returning each version that the staged changes would ``insert`` or ``update``."""
    stored_df = read_table(spark, data_dir, "stored_users")
    changes_df = read_table(spark, data_dir, "user_changes")
    action = when(col("is_new"), "insert").otherwise("update")
    return compute_scd2_upserts(stored_df, changes_df, feed_precedence()).select(
        action.alias("action"), *stored_df.columns
    )


def build_dim_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load of staged videos to the stored video dimension and return it."""
    warehouse = init_warehouse(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "video_uploads")
    for load_no in list_load_numbers(uploads_df):
        warehouse.append_videos(uploads_df.filter(col("load_no") == load_no))
    return warehouse.videos.read()


def staging_to_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each staged load to both stored dimensions and return an overview of them."""
    warehouse = init_warehouse(spark, data_dir)
    changes_df = read_table(spark, data_dir, "user_changes")
    uploads_df = read_table(spark, data_dir, "video_uploads")
    for load_no in list_load_numbers(changes_df, uploads_df):
        load_filter = col("load_no") == load_no
        warehouse.apply_load(
            changes_df.filter(load_filter),
            uploads_df.filter(load_filter),
            feed_precedence(),
        )
    return warehouse.overview()
