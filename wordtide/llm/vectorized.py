"""NumPy helpers for the work inside a task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Hand freed memory back to the system.

    Workers are reused, and Arrow's allocator and the C library's each keep the most they have ever
    held. Left alone, a worker grows to the sum of the peaks of all its different tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> np.uint64(30))
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    opens = np.ones(len(columns[0]), dtype=bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique`` with ``return_inverse``, but faster on evenly spread integers.

    Sorting values is much cheaper than sorting indexes, so each index rides in the low bits of its
    value. A second, nearly free sort repairs the few places where those bits mattered.
    """
    low_bits = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~low_bits | np.arange(len(hashes))) & low_bits
    ordered = hashes[order]
    repair = np.argsort(ordered, kind="stable")
    order, ordered = order[repair], ordered[repair]
    opens = is_run_start(ordered)
    inverse = np.empty(len(hashes), dtype=np.int64)
    inverse[order] = np.cumsum(opens) - 1
    return ordered[opens], inverse


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that the pairs of row numbers connect it to."""
    roots = np.arange(size, dtype=left.dtype)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_column(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """The lists in a column, end to end."""
    return pc.list_flatten(rows[column]).to_numpy(zero_copy_only=False)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into even pieces of about ``limit`` bytes of a column. No row is cut."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        marks = np.linspace(0, starts[-1], starts[-1] // limit + 2)
        cuts = np.unique(np.searchsorted(starts, marks))
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)
            release_memory()
