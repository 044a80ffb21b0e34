"""Find near-duplicate 64-bit fingerprints by Hamming distance, using a tree index in Gray code order.

Neighbours in Gray code order share most of their leading bits. Each node of a tree over the sorted
fingerprints stores the bits common to its subtree. A search accumulates the distance as it descends and
prunes a subtree as soon as the limit is exceeded. See Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

Fingerprints that differ in at most d bits match in at least one of d + 1 bands. The index is therefore
built for d + 1 bit rotations, each with a different leading band that must match exactly. This keeps
nearly all searches within one block of the sorted data, and so within one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, shiftrightunsigned

from vidlake.operators.joins import skew_join, spread
from vidlake.workspace import checkpointed

BLOCK_SIZE = 8192
MAX_FRONTIER = 1 << 18

_ALL_BITS = np.uint64(2**64 - 1)
_BLOCK_SCHEMA = (
    "rotation BIGINT, block BIGINT, open_band BIGINT, mask BIGINT, leaves ARRAY<BIGINT>"
)
_ARROW_BLOCK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["rotation", "block", "open_band", "mask"], pa.int64()),
        "leaves": pa.list_(pa.int64()),
    }
)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``fingerprint, other`` that connect all values within Hamming distance ``max_distance``.

    ``fingerprints`` must have distinct ``fingerprint`` values. Each task reduces its matching pairs to a
    spanning forest, which preserves the connected components. A band that spans several blocks is searched
    by block pair, after pruning the pairs with an index over each block's shared bits.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    search = _BandSearch(max_distance, block_size)
    ranked = _rank_rotations(
        fingerprints, [band * search.band_bits for band in range(max_distance + 1)]
    )
    sorted_df = ranked.repartitionByRange("rotation", "rank").sortWithinPartitions(
        "rotation", "rank"
    )
    blocks = checkpointed(
        sorted_df.drop("rank").mapInArrow(search.cut_blocks, _BLOCK_SCHEMA)
    )

    by_band = (
        blocks.drop("leaves")
        .filter(isnotnull("open_band"))
        .groupBy("rotation", "open_band")
    )
    pairs = by_band.applyInArrow(
        lambda band: search.pair_blocks(band),
        "rotation BIGINT, block BIGINT, other BIGINT",
    )
    block_leaves = blocks.filter(isnotnull("open_band")).select(
        "rotation", "block", "leaves"
    )
    cross_block = skew_join(pairs, block_leaves, ["rotation", "block"])
    cross_block = skew_join(
        cross_block,
        block_leaves.toDF("rotation", "other", "probes"),
        ["rotation", "other"],
    )
    within_block = blocks.select(
        "rotation", "leaves", lit(None).cast("array<bigint>").alias("probes")
    )
    comparisons = within_block.union(
        spread(cross_block, ["block", "other"]).select(*within_block.columns)
    )
    return comparisons.mapInArrow(
        search.link_blocks, "fingerprint BIGINT, other BIGINT"
    )


class GrayTree:
    """A binary tree over bit patterns, in which each node stores the bits shared by all of its leaves.

    Bits outside a leaf's mask are wildcards. Results are correct for any leaf order; Gray code order
    makes the search fast.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray):
        self.levels = []
        while len(patterns) > 1:
            parent_patterns, parent_masks = _shared_bits(
                patterns, masks, np.arange(0, len(patterns), 2)
            )
            self.levels.insert(
                0, (patterns, masks & ~parent_masks.repeat(2)[: len(masks)])
            )
            patterns, masks = parent_patterns, parent_masks
        self.levels.insert(0, (patterns, masks))

    def search(
        self,
        probes: np.ndarray,
        masks: np.ndarray,
        max_distance: int,
        exact_mask: np.uint64,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of probe-leaf pairs within ``max_distance`` that match on all bits of ``exact_mask``."""
        zeros = np.zeros(len(probes), np.intp)
        stack = [(0, np.arange(len(probes)), zeros, zeros)]
        while stack:
            depth, probe, node, distance = stack.pop()
            patterns, node_masks = self.levels[depth]
            diff_bits = (
                (probes[probe] ^ patterns[node]) & node_masks[node] & masks[probe]
            )
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (diff_bits & exact_mask == 0)
            probe = probe[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if depth + 1 == len(self.levels):
                yield probe, node
                continue
            children = (2 * node[:, None] + [0, 1]).ravel()
            valid_indices = np.flatnonzero(children < len(self.levels[depth + 1][0]))
            for start in range(0, len(valid_indices), MAX_FRONTIER):
                chunk = valid_indices[start : start + MAX_FRONTIER]
                stack.append(
                    (
                        depth + 1,
                        probe[chunk // 2],
                        children[chunk],
                        distance[chunk // 2],
                    )
                )


@dataclass(frozen=True)
class _BandSearch:
    """The executor-side steps of ``find_near_duplicate_edges``, which operate on rotated fingerprints."""

    max_distance: int
    block_size: int

    @property
    def band_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    @property
    def band_mask(self) -> np.uint64:
        return _ALL_BITS << np.uint64(64 - self.band_bits)

    def cut_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split sorted fingerprints into blocks, each keyed by its first leaf, with a mask of its shared bits."""
        for batch in batches:
            rotations = batch["rotation"].to_numpy()
            values = _to_uint64(batch["rotated"])
            for rotation in np.unique(rotations):
                rotation_values = values[rotations == rotation]
                for start in range(0, len(rotation_values), self.block_size):
                    blocks = self._blocks(
                        rotation, rotation_values[start : start + self.block_size]
                    )
                    yield pa.RecordBatch.from_pylist(list(blocks), _ARROW_BLOCK_SCHEMA)

    def _blocks(self, rotation: int, chunk: np.ndarray) -> Iterator[dict]:
        """Split off a chunk's first and last bands as open blocks, since they may continue in adjacent chunks."""
        bands = (chunk & self.band_mask).view(np.int64)
        boundaries = np.flatnonzero(bands[1:] != bands[:-1]) + 1
        starts = np.unique([0, *boundaries[:1], *boundaries[-1:]])
        _, masks = _shared_bits(chunk, np.full_like(chunk, _ALL_BITS), starts)
        for start, end, mask in zip(
            starts, [*starts[1:], len(chunk)], masks.view(np.int64)
        ):
            leaves = chunk[start:end].view(np.int64)
            open_band = bands[start] if start == 0 or end == len(chunk) else None
            yield dict(
                rotation=rotation,
                block=leaves[0],
                open_band=open_band,
                mask=mask,
                leaves=leaves,
            )

    def pair_blocks(self, blocks: pa.Table) -> pa.Table:
        """Return candidate block pairs in one band: those whose shared bits are within ``max_distance``."""
        blocks = blocks.take(np.argsort(_gray_ranks(_to_uint64(blocks["block"]))))
        patterns = _to_uint64(blocks["block"])
        masks = _to_uint64(blocks["mask"])
        matches = GrayTree(patterns, masks).search(
            patterns, masks, self.max_distance, self.band_mask
        )
        left, right = np.concatenate(
            [np.stack(pair)[:, pair[0] < pair[1]] for pair in matches], axis=1
        )
        return (
            blocks.select(["rotation", "block"])
            .take(left)
            .append_column("other", blocks["block"].take(right))
        )

    def link_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges by matching each block against its ``probes``, or against itself if ``probes`` is null."""
        for batch in batches:
            for rotation, leaves, probes in zip(*batch.columns):
                leaves = _to_uint64(leaves.values)
                values = (
                    np.concatenate([leaves, _to_uint64(probes.values)])
                    if probes.is_valid
                    else leaves
                )
                roots = self._roots(
                    values,
                    len(leaves),
                    first_probe=len(leaves) if probes.is_valid else 0,
                )
                is_child = roots != np.arange(len(values))
                shift = rotation.as_py()
                unrotated = (
                    values >> np.uint64(shift) | values << np.uint64(-shift % 64)
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "fingerprint": unrotated[is_child],
                        "other": unrotated[roots[is_child]],
                    }
                )

    def _roots(self, values: np.ndarray, n_leaves: int, first_probe: int) -> np.ndarray:
        """Run union-find over probe-leaf matches and return the lowest index in each value's component."""
        roots = np.arange(len(values))
        masks = np.full_like(values, _ALL_BITS)
        tree = GrayTree(values[:n_leaves], masks[:n_leaves])
        for probe, leaf in tree.search(
            values[first_probe:], masks, self.max_distance, self.band_mask
        ):
            edges = roots[np.stack([probe + first_probe, leaf])]
            while (edges := edges[:, edges[0] != edges[1]]).size:
                np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                edges = roots[edges]
        return roots


def _rank_rotations(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Return one row per fingerprint and ``rotation``, with the ``rotated`` value and its Gray code ``rank``."""
    ranked = fingerprints.select(
        explode(lit(rotations)).alias("rotation"), "fingerprint"
    ).select(
        "rotation",
        expr(
            "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
        ).alias("rotated"),
    )
    rank = col("rotated")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
        rank = col("rank")
    return ranked


def _gray_ranks(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ values >> np.uint64(shift)
    return values


def _shared_bits(
    patterns: np.ndarray, masks: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern and mask of the bits shared within each group; groups begin at ``starts``."""
    all_set = np.bitwise_and.reduceat(patterns, starts)
    any_set = np.bitwise_or.reduceat(patterns, starts)
    return all_set, np.bitwise_and.reduceat(masks, starts) & ~(all_set ^ any_set)


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
