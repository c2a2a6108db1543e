"""Token file format using patched frame-of-reference (PFOR) compression (Zukowski et al., 2006).

Each block of 128 token ids is stored as offsets from the block minimum, bit-packed at the width needed
for a chosen percentile of those offsets. The high bits of larger offsets go to the block's exception list.

Files are little-endian and contain the following sections:

==============  ==================================================================================
header          ``HEADER_DTYPE``
documents       one ``DOCUMENT_DTYPE`` record per document, in the order their tokens are stored
block index     one ``BLOCK_DTYPE`` record per block, plus a sentinel marking the last block's end
packed bits     per block, ``width`` planes of 16 bytes; plane ``j`` has bit ``j`` of each offset
positions       per exception, one byte: its position within the block
high bits       per exception, ``patch_bytes`` bytes: its offset shifted right by ``width``
==============  ==================================================================================
"""

from __future__ import annotations

import math

import numpy as np

from stridelake.llm.arrays import counts_to_offsets

MAGIC = b"PFORIDS1"
BLOCK_IDS = 128
_PLANE_BYTES = BLOCK_IDS // 8

HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("documents", "<u8"), ("ids", "<u8"), ("patch_bytes", "u1")]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
BLOCK_DTYPE = np.dtype(
    [("first_plane", "<u4"), ("first_exception", "<u4"), ("minimum", "<u4")]
)


def pack(documents: np.ndarray, ids: np.ndarray, percentile: float) -> bytes:
    """Serialize ``documents`` (a ``DOCUMENT_DTYPE`` array) and their concatenated uint32 ``ids`` as a token file."""
    blocks = np.pad(
        ids.astype(np.uint32, copy=False), (0, -len(ids) % BLOCK_IDS), "edge"
    ).reshape(-1, BLOCK_IDS)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    rank = math.ceil(BLOCK_IDS * percentile / 100) - 1
    widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1]

    plane_offsets = counts_to_offsets(widths)
    planes = np.empty((plane_offsets[-1], _PLANE_BYTES), np.uint8)
    for bit in range(widths.max(initial=0)):
        has_plane = widths > bit
        planes[plane_offsets[:-1][has_plane] + bit] = np.packbits(
            blocks & np.uint32(1 << bit) != 0, axis=1
        )[has_plane]

    blocks >>= widths.astype(np.uint32)[:, None]
    exception_indices = np.flatnonzero(blocks)
    patches = blocks.ravel()[exception_indices]
    patches = patches.astype(
        np.min_scalar_type(patches.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(blocks) + 1, BLOCK_DTYPE)
    index["first_plane"] = plane_offsets
    index["first_exception"] = np.searchsorted(
        exception_indices, np.arange(len(index)) * BLOCK_IDS
    )
    index["minimum"][:-1] = minima
    header = np.array((MAGIC, len(documents), len(ids), patches.itemsize), HEADER_DTYPE)
    positions = (exception_indices % BLOCK_IDS).astype(np.uint8)
    return b"".join(
        section.tobytes()
        for section in (header, documents, index, planes, positions, patches)
    )


class TokenFile:
    """Random-access reader for a token file. ``content`` can be any buffer, such as a memory map."""

    def __init__(self, content: bytes | memoryview):
        offset = 0

        def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(content, dtype, count, offset)
            offset += values.nbytes
            return values

        magic, num_documents, self.size, patch_bytes = read_section(HEADER_DTYPE, 1)[
            0
        ].item()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.documents = read_section(DOCUMENT_DTYPE, num_documents)
        self.index = read_section(BLOCK_DTYPE, math.ceil(self.size / BLOCK_IDS) + 1)
        num_planes, num_exceptions, _ = self.index[-1].item()
        self._planes = read_section("u1", num_planes * _PLANE_BYTES).reshape(
            -1, _PLANE_BYTES
        )
        self._places = read_section("u1", num_exceptions)
        self._patches = read_section(f"<u{patch_bytes}", num_exceptions)

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, unpacking only the blocks that contain them."""
        end = self.size if end is None else end
        if not 0 <= start <= end <= self.size:
            raise IndexError(
                f"ids {start} to {end} are not within the file's {self.size}"
            )
        index = self.index[start // BLOCK_IDS : math.ceil(end / BLOCK_IDS) + 1]
        widths = np.diff(index["first_plane"])
        blocks = np.zeros((len(widths), BLOCK_IDS), np.uint32)
        for bit in reversed(range(widths.max(initial=0))):
            has_plane = widths > bit
            plane = np.zeros((len(widths), _PLANE_BYTES), np.uint8)
            plane[has_plane] = self._planes[index["first_plane"][:-1][has_plane] + bit]
            blocks <<= 1
            blocks |= np.unpackbits(plane, axis=1)

        exceptions = slice(index["first_exception"][0], index["first_exception"][-1])
        block_idx = np.repeat(np.arange(len(widths)), np.diff(index["first_exception"]))
        blocks[block_idx, self._places[exceptions]] |= (
            self._patches[exceptions].astype(np.uint32) << widths[block_idx]
        )
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[start % BLOCK_IDS :][: end - start]
