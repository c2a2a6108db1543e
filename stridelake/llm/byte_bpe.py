"""Byte-level BPE with tiktoken and a local rank file: encode text to token ids and decode ids to raw bytes."""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import counts_to_offsets, list_array
from stridelake.llm.batches import Columns, map_values, sanitize_text

# The pre-tokenization pattern used to build the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe to split here: the split pattern never matches or looks ahead from non-whitespace into whitespace.
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])")


class ByteBpe:
    """Tokenizer for a rank file, without special tokens. Passes text to tiktoken in chunks of about ``chunk_chars``."""

    def __init__(self, rank_file: str, chunk_chars: int = 8192):
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [self._encode_chunk(chunk) for chunk in self._chunks(text)]
        )

    def decode(self, ids: list[int]) -> bytes | None:
        """Decode token ids to raw bytes, or return None if any id is out of vocabulary."""
        try:
            return self._encoding.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        ids = [self.encode(text) for text in texts.to_pylist()]
        return list_array(
            np.concatenate(ids).view(np.int32),
            counts_to_offsets([len(sequence) for sequence in ids]),
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [self.decode(ids[start:end].tolist()) for start, end in pairwise(bounds)],
            pa.binary(),
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding.encode_to_numpy(chunk, disallowed_special=())
        ids: list[int] = []
        for match in regex.finditer(SPLIT_PATTERN, chunk):
            is_short = len(match[0]) <= self._chunk_chars
            ids += (
                self._encoding.encode_ordinary(match[0])
                if is_short
                else self._merge_long(match[0].encode())
            )
        return np.array(ids, np.uint32)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges by rank using a heap. On a very long match, tiktoken is quadratic or overflows its stack."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        end_by_start: list[int | None] = list(range(1, len(piece) + 1))
        start_by_end = list(range(-1, len(piece)))
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, boundary, end))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, end = heapq.heappop(merge_heap)
            if end_by_start[start] == boundary and end_by_start[boundary] == end:
                end_by_start[start], end_by_start[boundary], start_by_end[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(start)
                push_candidate(end)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(end_by_start)
            if end
        ]


def encode_texts(
    docs_df: DataFrame, tokenizer: ByteBpe, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and token ``ids`` that match tiktoken's encoding of the full text.

    Each input row produces one output row, including duplicates and null document ids. Null or empty
    text produces an empty list.
    """
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)
    return map_values(
        docs_df,
        sanitize_text(),
        lambda texts: [tokenizer_bc.value.encode_all(texts)],
        "ids array<int>",
        keep,
    )


def decode_ids(
    df: DataFrame, tokenizer: ByteBpe, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the bytes ``decoded`` from ``ids``, which may end mid-character.

    Null and empty lists decode to empty bytes. A list containing a null or out-of-vocabulary id decodes to null.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return map_values(
        df,
        F.col("ids"),
        lambda ids: [tokenizer_bc.value.decode_all(ids)],
        "decoded binary",
        keep,
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer: ByteBpe, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in a single pass for round-trip validation."""
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> Columns:
        ids = tokenizer_bc.value.encode_all(texts)
        return ids, tokenizer_bc.value.decode_all(ids)

    return map_values(
        docs_df, sanitize_text(), round_trip, "ids array<int>, decoded binary", keep
    )
