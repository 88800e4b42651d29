"""NumPy helpers for the work inside a task.

Lists of lists are one flat array and its ``bounds``: list ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one for each seed."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position, the end included, the next eight bytes as a little-endian number."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists with these lengths, its place in its list."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def copies(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: all occurrences of the values that repeat, and all but one of each."""
    order = np.argsort(values)
    again = np.flatnonzero(~run_start_mask(values[order]))
    repeated, surplus = np.zeros((2, len(values)), bool)
    surplus[order[again]] = True
    repeated[order[again - 1]] = True
    return repeated | surplus, surplus


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and the place of each value among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[encoded.indices.to_numpy()]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """A structured array as long as the first field. Fields that are not given are zero."""
    made = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        made[name] = values
    return made


def coalesce_arrays(pieces: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Join consecutive arrays into ones of at least ``size`` elements, but for the last."""
    held, count = [], 0
    for piece in pieces:
        held.append(piece)
        count += len(piece)
        if count >= size:
            joined, held, count = np.concatenate(held), [], 0
            yield joined
    if count:
        yield np.concatenate(held)


def columns(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Arrow columns without nulls as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]
