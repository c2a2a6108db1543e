"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridelake.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flatten_bytes,
    hash_spans,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    In ``data``, text ``t`` starts at ``text_bounds[t]`` and is followed by one line feed.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def values(self) -> pa.Array:
        return binary_array(
            self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the unique words and each word's dictionary index."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
    return _split_by_byte_class(texts, _NOT_SPACE)


def split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words made of Unicode letters and combining marks."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
    return _split_by_byte_class(pc.utf8_lower(cleaned_texts), _LETTER)


def _split_by_byte_class(texts: pa.Array, word_byte_table: bytes) -> Words:
    empty, line_feed = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
    data, text_bounds = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, line_feed)
    )
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    return Words(
        data, in_word, starts, ends, np.searchsorted(starts, text_bounds), text_bounds
    )
