"""Vectorized extraction of words, lines and shingles as byte offsets and 64-bit hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelftally.llm.common.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    sliding_uint64,
    mix64,
    run_bounds,
)

_ROW_OVERHEAD_BYTES = 32
_MAX_VECTORIZED_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def byte_class(members: Iterable[int], negated: bool = False) -> bytes:
    """Build a ``bytes.translate`` table: 1 for members, 0 otherwise (inverted if ``negated``)."""
    members = set(members)
    return bytes((byte in members) != negated for byte in range(256))


NOT_SPACE = byte_class(b" \t\n\v\f\r", negated=True)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``block_bytes`` of ``column`` data.

    Rows are assigned by start offset, so a block's last row may extend past the target size.
    """
    for batch in batches:
        offsets = lengths_to_bounds(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        )[:-1]
        for start, end in pairwise(run_bounds(offsets // block_bytes)):
            yield batch.slice(start, end - start)


class Spans(NamedTuple):
    """Byte ranges in a :class:`Texts` buffer; ``bounds`` delimits the ranges of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """Texts concatenated into one byte buffer, with their offsets in ``bounds``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def runs(self, class_table: bytes = NOT_SPACE) -> Spans:
        """Return the maximal runs of a :func:`byte_class` in each text (words by default)."""
        in_class = self.mask(class_table)
        continues_run = np.zeros(len(in_class) + 1, bool)
        continues_run[1:-1] = in_class[1:] & in_class[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(in_class & ~continues_run[:-1])
        ends = np.flatnonzero(in_class & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span."""
        windows = sliding_uint64(self.data)
        starts = spans.starts
        lengths = spans.ends - spans.starts
        prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunks)
            pending = pending[remaining > 8]
        ranges = zip(starts[pending].tolist(), spans.ends[pending].tolist())
        long_hashes = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in ranges
        )
        hashes[pending] = np.fromiter(long_hashes, np.uint64, len(pending))
        return hashes


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` word hashes, including those that cross text boundaries."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:num_shingles].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += word_hashes[shift : shift + num_shingles]
    return mix64(combined)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and per-list bounds of all ``width``-element windows within each list."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    window_bounds = lengths_to_bounds(counts)
    offsets = np.repeat(bounds[:-1] - window_bounds[:-1], counts)
    return np.arange(window_bounds[-1]) + offsets, window_bounds
