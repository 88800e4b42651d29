"""Elias-Fano encoding of a non-decreasing sequence, in about ``2 + log2(max / n)`` bits per value.

The low bits of each value are bit-packed. The high bits are stored in unary: value ``i`` sets bit
``high + i``, so ones represent values and zeros terminate buckets of values with equal high bits.
"""

import numpy as np

_HEADER_BYTES = 16
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sequence as bytes: a header (size, low-bit width), the low bits and the high bits."""
    values = values.astype("<i8")
    size = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(size, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    low_bytes = values.view(np.uint8).reshape(size, 8)[:, : low_bits // 8 + 1]
    lows = np.unpackbits(low_bytes, axis=1, count=low_bits, bitorder="little")
    highs = np.zeros((max_value >> low_bits) + size + 64, bool)
    highs[(values >> low_bits) + np.arange(size)] = True
    packed = [np.packbits(bits.ravel(), bitorder="little") for bits in (lows, highs)]
    return np.concatenate([np.array([size, low_bits], "<i8").view(np.uint8), *packed])


class EliasFano:
    """Vectorized random access and successor search over the output of :func:`encode`.

    The low bits, which make up most of the data, are read in place. Lookup tables for the ones and
    zeros of the high bits are precomputed at construction.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.size, self._low_bits = map(int, data[:_HEADER_BYTES].view("<i8"))
        low_bytes = -(-self.size * self._low_bits // 8)
        self._mask = (1 << self._low_bits) - 1
        self._eights = np.ndarray(low_bytes + 1, "<i8", data, _HEADER_BYTES, (1,))
        bits = np.unpackbits(data[_HEADER_BYTES + low_bytes :], bitorder="little").view(
            bool
        )
        one_positions = np.flatnonzero(bits)
        zero_positions = np.flatnonzero(~bits)
        self._highs = (one_positions - np.arange(len(one_positions))).astype(np.uint32)
        self._bucket_bounds = np.append(
            0, zero_positions - np.arange(len(zero_positions))
        ).astype(np.uint32)

    def _lows(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._low_bits
        return self._eights[bit_offsets >> 3] >> (bit_offsets & 7) & self._mask

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return self._highs[indexes].astype(np.int64) << self._low_bits | self._lows(
            indexes
        )

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``size`` if there is none."""
        buckets = targets >> self._low_bits
        lower_bounds = self._bucket_bounds.take(buckets, mode="clip").astype(np.int64)
        upper_bounds = self._bucket_bounds.take(buckets + 1, mode="clip").astype(
            np.int64
        )
        pending = np.flatnonzero(lower_bounds < upper_bounds)
        left, right, target_lows = (
            lower_bounds[pending],
            upper_bounds[pending],
            targets[pending] & self._mask,
        )
        while len(pending):
            mid = (left + right) >> 1
            below_target = self._lows(mid) < target_lows
            left, right = np.where(below_target, mid + 1, left), np.where(
                below_target, right, mid
            )
            lower_bounds[pending] = left
            active = np.flatnonzero(left < right)
            pending, left, right, target_lows = (
                x[active] for x in (pending, left, right, target_lows)
            )
        return lower_bounds
