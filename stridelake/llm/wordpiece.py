"""Count greedy longest-match WordPiece tokens in linear time, without materializing the tokens.

The vocabulary trie uses failure links as in Song et al., "Fast WordPiece Tokenization" (2021). The paper
stores the list of tokens to pop on each failure; this implementation stores only their count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stridelake.llm.arrays import flatten_bytes, row_sums
from stridelake.llm.batches import Columns, map_values, sanitize_text
from stridelake.llm.words import split_words

CONTINUATION = "##"

_NO_NODE = -1
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1

# Fall back to a scalar loop at or below this many words, since each NumPy step has a fixed overhead.
_SMALL_BATCH_WORDS = 32


def read_pieces(vocabulary_file: str) -> list[str]:
    """Read a vocabulary in ``##`` notation from a text file (one piece per line) or a SentencePiece ``.model``."""
    if not vocabulary_file.endswith(".model"):
        return Path(vocabulary_file).read_text(encoding="utf-8").split("\n")
    model = SentencePieceProcessor(model_file=vocabulary_file)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return [
        piece[1:] if piece[0] == "▁" else CONTINUATION + piece
        for piece in map(model.id_to_piece, regular_ids)
    ]


class PieceCounter:
    """Token-counting automaton over the UTF-8 bytes of ``pieces``. Continuation pieces are prefixed with ``##``."""

    def __init__(self, pieces: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in pieces:
            node = _CONTINUATION_ROOT if piece.startswith(CONTINUATION) else _WORD_ROOT
            for byte in piece.removeprefix(CONTINUATION).encode():
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        failure_links = [_NO_NODE] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback = failure_links[parent]
                num_popped = pop_counts[parent]
                while fallback != _NO_NODE and byte not in children[fallback]:
                    fallback, num_popped = (
                        failure_links[fallback],
                        num_popped + pop_counts[fallback],
                    )
                if fallback != _NO_NODE:
                    failure_links[node], pop_counts[node] = (
                        children[fallback][byte],
                        num_popped,
                    )

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = np.array(failure_links)
        self._pops = np.array(pop_counts)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the piece count of each non-empty word, or 0 if it cannot be tokenized. Vectorized across words."""
        data, offsets = flatten_bytes(words)
        edge_keys, children = self._edge_table
        counts = np.zeros(len(words), np.int64)
        word_idx = np.arange(len(words))
        nodes = np.full(len(words), _WORD_ROOT)
        cursors = offsets[:-1]
        while len(word_idx) > _SMALL_BATCH_WORDS:
            at_end = cursors == offsets[word_idx + 1]
            edge_idx = edge_keys.get_indexer(
                nodes << 8 | data.take(cursors, mode="clip")
            )
            is_failure = at_end | (edge_idx < 0)
            counts[word_idx[is_failure]] += self._pops[nodes[is_failure]]
            nodes = np.where(is_failure, self._failure[nodes], children[edge_idx])
            cursors = cursors + ~is_failure
            counts[word_idx[nodes == _NO_NODE]] = 0
            is_active = (nodes != _NO_NODE) & ~(at_end & (nodes == _CONTINUATION_ROOT))
            word_idx = word_idx[is_active]
            nodes = nodes[is_active]
            cursors = cursors[is_active]
        for i, node, start in zip(word_idx, nodes.tolist(), cursors):
            counts[i] = self._finish(
                node, data[start : offsets[i + 1]].tobytes(), counts[i]
            )
        return counts

    def _finish(self, node: int, suffix: bytes, count: int) -> int:
        for byte in suffix:
            while (child := self._edges.get(node << 8 | byte)) is None:
                node, count = self._failure.item(node), count + self._pops.item(node)
                if node == _NO_NODE:
                    return 0
            node = child
        while node not in (_CONTINUATION_ROOT, _NO_NODE):
            node, count = self._failure.item(node), count + self._pops.item(node)
        return count if node == _CONTINUATION_ROOT else 0

    @cached_property
    def _edge_table(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self._edges), np.int64), np.array(
            [*self._edges.values(), _NO_NODE]
        )


def count_tokens(
    docs: DataFrame, counter: PieceCounter, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Text is split on whitespace with no further normalization. A word that cannot be tokenized counts as
    one unknown token. Null or empty text has zero counts. Duplicate rows and null ids are preserved.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        unique_words, codes = words.distinct()
        piece_counts = broadcast_counter.value.count(unique_words)[codes]
        unknown_counts = row_sums(piece_counts == 0, words.bounds, np.int64)
        return (
            words.counts,
            row_sums(piece_counts, words.bounds) + unknown_counts,
            unknown_counts,
        )

    return map_values(
        docs,
        sanitize_text(),
        count_batch,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        keep,
    )
