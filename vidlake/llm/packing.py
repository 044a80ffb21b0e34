"""Tokenize documents and pack the token ids into fixed-length rows using best-fit decreasing.

Only documents longer than a row are split, and no tokens are dropped. Each task packs its own documents
in bounded pools, so no shuffle is needed. See Ding et al., "Fewer Truncations Improve Language
Modeling" (2024).
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidlake.llm.texts import encode_utf8

ROW_LENGTH = 2048
POOL_ROWS = 4096
ROWS_PER_BATCH = 256
BLOCK_CHARACTERS = 1 << 15

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Reverse search for the last position where SPLIT_PATTERN splits regardless of the surrounding text.
_LAST_RUN_END = regex.compile(
    r"\S(?=[ \t\r\n])|\p{L}(?=\P{L})|\p{N}(?=\P{N})", regex.REVERSE
)
_PACKED_SCHEMA = (
    "n_tokens INT, token_ids BINARY, position_ids BINARY, segment_offsets ARRAY<INT>, "
    "doc_ids ARRAY<BIGINT>, piece_nos ARRAY<INT>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``end_id``, the highest rank plus one, is both the EOS and padding token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one Base64 token and its id per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        return _unsigned_type(self.end_id)

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer without special tokens, so input text can never be encoded as one."""
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class _TokenChunk(NamedTuple):
    doc_id: int | None
    number: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    row_length: int = ROW_LENGTH,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Pack all documents, each followed by the EOS token, into rows of ``row_length`` token ids.

    * ``row_id``: unique, but not consecutive; ``n_tokens``: the token count excluding padding.
    * ``token_ids``, ``position_ids``: one matrix row each, encoded as little-endian uint16 (uint32 if
      needed). Positions restart at 0 for each segment and are 0 in the padding.
    * ``segment_offsets``: the cumulative segment lengths, from 0 to ``n_tokens``.
    * ``doc_ids``, ``piece_nos``: each segment's document id and zero-based chunk index in that document.

    Null text is treated as empty and produces only the EOS token. Null ids and duplicate rows are
    preserved, and empty input produces empty output. Each task packs about ``pool_rows`` rows at a time.
    Chunks of equal length are ordered by id, so the result is independent of input order within a pool.

    With the default split pattern, the token ids match those from tokenizing the whole text in one call.
    The only exception is an unbroken run of about ``BLOCK_CHARACTERS`` or more letters, digits, symbols or
    spaces, which is tokenized in parts but still decodes to the original text.
    """
    if row_length < 1:
        raise ValueError("row_length must be positive")
    schema = to_arrow_schema(StructType.fromDDL(_PACKED_SCHEMA))
    build_row = partial(_build_packed_row, length=row_length, padding=vocabulary.end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _pool_chunks(
            _tokenize_and_chunk(batches, vocabulary, row_length), pool_rows * row_length
        ):
            pool.sort(
                key=lambda chunk: (
                    -len(chunk.ids),
                    chunk.doc_id is None,
                    chunk.doc_id,
                    chunk.number,
                )
            )
            bins = best_fit([len(chunk.ids) for chunk in pool], row_length)
            for start in range(0, len(bins), ROWS_PER_BATCH):
                rows = [
                    build_row([pool[index] for index in indexes])
                    for indexes in bins[start : start + ROWS_PER_BATCH]
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    packed = docs.select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    ).mapInArrow(pack_partition, _PACKED_SCHEMA)
    return packed.select(monotonically_increasing_id().alias("row_id"), "*")


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory and return a DataFrame that reads them back."""
    packed.write.parquet(path, compression="zstd")
    return packed.sparkSession.read.schema(packed.schema).parquet(path)


def as_matrix(
    column: pa.Array | pa.ChunkedArray, row_length: int = ROW_LENGTH
) -> np.ndarray:
    """Decode a batch of stored ``token_ids`` or ``position_ids`` into a matrix for a data loader."""
    rows = column.to_pylist()
    item_size = len(rows[0]) // row_length if rows else 2
    return np.frombuffer(b"".join(rows), f"<u{item_size}").reshape(-1, row_length)


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, in order, to the fullest bin it fits in, and return the item indexes per bin."""
    bins: list[list[int]] = []
    open_bins = _BinCapacityTree(capacity)
    for index, length in enumerate(lengths):
        free_space, best_bin = open_bins.take_tightest(length) or (capacity, [])
        if not best_bin:
            bins.append(best_bin)
        best_bin.append(index)
        open_bins.put(free_space - length, best_bin)
    return bins


class _BinCapacityTree:
    """A segment tree that indexes bins by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._bins: dict[int, list[list[int]]] = defaultdict(list)

    def put(self, free_space: int, contents: list[int]) -> None:
        self._bins[free_space].append(contents)
        self._refresh(free_space)

    def take_tightest(self, required_space: int) -> tuple[int, list[int]] | None:
        """Pop the best-fitting bin and return its free space and contents, or None if no bin fits."""
        if self._most_room[1] < required_space:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < required_space)
        free_space = node - self._n_leaves
        contents = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, contents

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        value = free_space if self._bins[free_space] else 0
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, row_length: int
) -> Iterator[_TokenChunk]:
    """Tokenize each document and split it into chunks of ``row_length`` tokens plus a remainder."""
    encode = vocabulary.encoding().encode_ordinary
    id_type = vocabulary.id_type
    eos = np.array([vocabulary.end_id], id_type)
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            blocks = _split_text_blocks(text.as_py().decode(errors="replace"))
            token_ids = np.concatenate(
                [*(np.array(encode(block), id_type) for block in blocks), eos]
            )
            for chunk_index, start in enumerate(range(0, len(token_ids), row_length)):
                yield _TokenChunk(
                    doc_id, chunk_index, token_ids[start : start + row_length]
                )


def _split_text_blocks(text: str) -> Iterator[str]:
    """Split long text at pre-tokenization boundaries, falling back to the block size limit if there is none."""
    start = 0
    while (limit := start + BLOCK_CHARACTERS) < len(text):
        boundary = _LAST_RUN_END.search(text, start, limit)
        end = boundary.end() if boundary else limit
        yield text[start:end]
        start = end
    yield text[start:]


def _pool_chunks(
    pieces: Iterator[_TokenChunk], pool_tokens: int
) -> Iterator[list[_TokenChunk]]:
    """Buffer chunks into pools of about ``pool_tokens`` tokens, rounding short ones up for object memory overhead."""
    pool, pool_size = [], 0
    for chunk in pieces:
        pool.append(chunk)
        pool_size += max(len(chunk.ids), 32)
        if pool_size >= pool_tokens:
            yield pool
            pool, pool_size = [], 0
    yield pool


def _build_packed_row(pieces: list[_TokenChunk], length: int, padding: int) -> dict:
    lengths = [len(chunk.ids) for chunk in pieces]
    offsets = np.cumsum([0, *lengths])
    n_tokens = int(offsets[-1])
    token_ids = np.full(length, padding, pieces[0].ids.dtype)
    positions = np.zeros(length, _unsigned_type(length - 1))
    token_ids[:n_tokens] = np.concatenate([chunk.ids for chunk in pieces])
    positions[:n_tokens] = np.arange(n_tokens) - offsets[:-1].repeat(lengths)
    return dict(
        n_tokens=n_tokens,
        token_ids=token_ids.tobytes(),
        position_ids=positions.tobytes(),
        segment_offsets=offsets.tolist(),
        doc_ids=[chunk.doc_id for chunk in pieces],
        piece_nos=[chunk.number for chunk in pieces],
    )


def _unsigned_type(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")
