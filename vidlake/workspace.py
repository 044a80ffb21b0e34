"""Shared storage for intermediate results that survives executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20
FIELD_BYTES = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name one, since
    its executors do not share a local disk.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(_create_temp_folder())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, truncating their lineage.

    A checkpoint inherits the planner's size estimate, which every join multiplies. In a loop, its digit count
    doubles with each iteration until planning stalls, so estimates of 2**63 bytes or more are discarded.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    materialized = rows.checkpoint()
    execution = materialized._jdf.queryExecution()
    if execution.logical().stats().sizeInBytes() < 2**63:
        return materialized
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), materialized._jdf.schema(), False
        ),
        spark,
    )


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpointed(rows.observe(observation, *metrics)), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count.

    An empty result gets ``limit(0)`` so the optimizer can prune the parts of a plan that depend on it.
    """
    materialized, metrics = checkpoint_with_metrics(rows, n_rows=count("*"))
    return (materialized if metrics["n_rows"] else materialized.limit(0)), metrics[
        "n_rows"
    ]


def broadcast_if_small(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the threshold; larger inputs use a shuffle join."""
    return broadcast(rows) if n_bytes <= MAX_BROADCAST_BYTES else rows


def checkpoint_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a typically small lookup table and broadcast it if its estimated size is within the threshold.

    Adaptive query execution would also broadcast it, but only after starting to shuffle the other side of the join.
    """
    materialized, metrics = checkpoint_with_metrics(
        rows, n_bytes=F.sum(estimate_row_bytes(rows))
    )
    return (
        broadcast_if_small(materialized, metrics["n_bytes"])
        if metrics["n_bytes"]
        else materialized.limit(0)
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including strings and arrays."""
    return _estimate_value_bytes(struct(*rows.columns), rows.schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, job: Callable[[Any], Any], items: Collection[Any]
) -> list[Any]:
    """Run a Spark job for each of a few independent items concurrently and return results in input order."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run a few independent steps concurrently and return results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, base_bytes)
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(base_bytes + octet_length(value), base_bytes)
    return base_bytes


def _create_temp_folder() -> str:
    """Create a local temporary folder that is removed when the process exits."""
    folder = tempfile.mkdtemp(prefix="vidlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
