"""A bit-sliced index for top-k dot product search over a block of integer vectors.

A *bit-sliced integer* is an array whose first axis is the bit position, least significant first, and whose
last axis holds bitmaps with one bit per indexed row, so each word operation processes 64 rows. See Rinfret,
O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).
"""

from __future__ import annotations

import numpy as np


class BitSlicedIndex:
    """Integer vectors stored as bit slices, with each dimension offset by its minimum value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self.lows = vectors.min(axis=0)
        offset_values = (vectors[id_order] - self.lows).T
        self.n_bits = max(int(offset_values.max()).bit_length(), 1)
        slices = np.stack(
            [_to_bitmaps(offset_values >> bit & 1) for bit in range(self.n_bits)]
        )
        # Negative weights use a dimension's complement. The trailing zero term pads the term lists.
        self.terms = np.concatenate(
            [slices, ~slices, np.zeros_like(slices[:, :1])], axis=1
        )

    @property
    def n_words(self) -> int:
        return self.terms.shape[-1]

    def top(
        self, weights: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query index, id, score)`` of the top ``k`` rows for each row of ``weights``.

        Rows with the same id as the query are excluded. Sums differ from the scores by a per-query offset,
        which is added only for the selected rows, using arithmetic modulo 2**64.
        """
        sums = self._weighted_sums(weights)
        queries, rows = np.nonzero(
            _top_k_mask(sums, _to_bitmaps(self.ids != query_ids[:, None]), k)
        )
        bits = sums[:64, queries, rows // 64] >> (rows % 64).astype(
            np.uint64
        ) & np.uint64(1)
        top_sums = (
            (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
            .sum(axis=0)
            .view(np.int64)
        )
        score_offsets = weights @ self.lows + np.minimum(weights, 0).sum(axis=1) * (
            (1 << self.n_bits) - 1
        )
        return queries, self.ids[rows], top_sums + score_offsets[queries]

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute weighted sums by shift-and-add: for each bit, sum the dimensions whose weight has it set."""
        n_dims = weights.shape[1]
        term_indices = np.arange(n_dims) + n_dims * (weights < 0)
        zero_index = 2 * n_dims
        magnitudes = np.abs(weights)
        low_slices = []
        carry = np.zeros((1, len(weights), self.n_words), np.uint64)
        for bit in range(int(magnitudes.max()).bit_length()):
            has_bit = magnitudes >> bit & 1
            active = np.sort(np.where(has_bit, term_indices, zero_index), axis=1)[
                :, : max(has_bit.sum(axis=1).max(), 1)
            ]
            total = add(carry, _sum_terms(self.terms.take(active.T, axis=1)))
            low_slices.append(total[:1])
            carry = total[1:]
        return np.concatenate([*low_slices, carry])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced integers with ripple carry. The result has one more slice than the wider operand."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit, left_slice in enumerate(left):
        right_slice = right[bit] if bit < len(right) else np.uint64(0)
        half_sum = left_slice ^ right_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= left_slice & right_slice
    return total


def _sum_terms(terms: np.ndarray) -> np.ndarray:
    """Sum bit-sliced integers along the second axis by pairwise reduction."""
    half = terms.shape[1] // 2
    if not half:
        return terms[:, 0]
    total = _sum_terms(add(terms[:, :half], terms[:, half : 2 * half]))
    return add(total, terms[:, -1]) if terms.shape[1] % 2 else total


def _top_k_mask(sums: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each query's top ``k`` candidates, scanning from the most significant slice down.

    Rows still tied after the last slice have equal sums; these ties are broken by row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bits in sums[::-1]:
        expanded = selected | tied & bits
        within_k = np.bitwise_count(expanded).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, expanded, selected)
        tied = tied & np.where(within_k, ~bits, bits)
    selected = _to_flags(selected)
    tied = _to_flags(tied)
    return selected | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - selected.sum(axis=1, keepdims=True)
    )


def _to_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _to_flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
