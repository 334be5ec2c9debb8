"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, a bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array; empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices totalling at most ``max_size``; an oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slices_by_count(length: int, step: int) -> Iterator[slice]:
    """Split ``length`` items into slices of size ``step``, clamped to at least 1."""
    step = max(1, step)
    return (slice(start, start + step) for start in range(0, length, step))


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach ``target_size``; yields no empty arrays."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += len(array)
        if buffered_size >= target_size:
            chunk = np.concatenate(buffer)
            buffer = []
            buffered_size = 0
            yield chunk
    if buffered_size:
        yield np.concatenate(buffer)
