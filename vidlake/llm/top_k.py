"""Exact top-k inner product search over quantised vectors.

Queries and candidates are both partitioned into blocks. Each task processes one tile (a query block and a
candidate block), so neither side has to fit in memory. Each task ranks its candidates with a bit-sliced index.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from vidlake.llm.bit_slices import BitSlicedIndex
from vidlake.operators.ordered import top_per_key
from vidlake.workspace import checkpoint_and_count

SCALE = 256
BLOCK_ROWS = 65_536
WORDS_PER_STEP = 1024


def quantise_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component x of ``embedding`` to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component, as well as vectors
    whose norm is large enough for an inner product to overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid = embeddings.filter(
        isnotnull("vec_id") & (squared_norm_bound < float(1 << 63))
    )
    return valid.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding`` and are passed through ``quantise_embeddings``. Candidates with
    the query's own id are excluded. Ties are broken by ascending ``vec_id``. Shorter vectors are zero-padded.
    Duplicate candidates can occupy several ranks. Identical queries are deduplicated, and different queries
    that share an id are ranked separately. The result is empty if either input is empty.
    """
    distinct_queries = quantise_embeddings(queries, scale).distinct()
    queries, n_queries = checkpoint_and_count(
        distinct_queries.withColumn("query_hash", xxhash64("vec_id", "vector"))
    )
    # Row ids distribute duplicate rows evenly across blocks, and the checkpoint keeps the ids stable.
    candidates, n_rows = checkpoint_and_count(
        quantise_embeddings(candidates, scale).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    n_query_blocks = max(math.ceil(n_queries / block_rows), 1)
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(
        math.ceil(n_rows / block_rows), math.ceil(n_cores / n_query_blocks)
    )

    def group_by_tile(
        df: DataFrame, query_block_expr: str, row_block_expr: str
    ) -> GroupedData:
        tile = (col("query_block") * n_row_blocks + col("row_block")).cast("int")
        blocks = df.selectExpr(
            "*", f"{query_block_expr} AS query_block", f"{row_block_expr} AS row_block"
        )
        tiles = blocks.select(*df.columns, tile.alias("tile"))
        return tiles.repartitionById(n_query_blocks * n_row_blocks, "tile").groupBy(
            "tile"
        )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k)

    query_tiles = group_by_tile(
        queries,
        f"pmod(query_hash, {n_query_blocks})",
        f"explode(sequence(0, {n_row_blocks - 1}))",
    )
    candidate_tiles = group_by_tile(
        candidates,
        f"explode(sequence(0, {n_query_blocks - 1}))",
        f"pmod(hash(row_no), {n_row_blocks})",
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, "query_id LONG, query_hash LONG, vec_id LONG, score LONG"
    )
    ranked = top_per_key(
        matches, ["query_id", "query_hash"], [desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Index a block of candidates and query it in batches small enough to keep the bitmaps in cache."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        n_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, candidates)
            ),
        )
        index = BitSlicedIndex(
            candidates["vec_id"].to_numpy(),
            _to_padded_matrix(candidates["vector"], n_dims),
        )
        query_matrix = _to_padded_matrix(queries["vector"], n_dims)
        query_ids = queries["vec_id"].to_numpy()
        batch_size = math.ceil(WORDS_PER_STEP / index.n_words)
        for start in range(0, len(queries), batch_size):
            query_indices, ids, scores = index.top(
                query_matrix[start : start + batch_size],
                query_ids[start : start + batch_size],
                k,
            )
            results.append(np.stack([start + query_indices, ids, scores]))
    query_indices, ids, scores = np.concatenate(results, axis=1)
    query_keys = queries.select(["vec_id", "query_hash"]).take(query_indices)
    return pa.table(
        {
            "query_id": query_keys["vec_id"],
            "query_hash": query_keys["query_hash"],
            "vec_id": ids,
            "score": scores,
        }
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
