"""NumPy idioms that several operators use inside their tasks."""

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, one after another."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjoining stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return first


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """How many equal values stand directly before each."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * run_start_mask(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one onto numbers that look random (SplitMix64)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chunks(size: int, step: int) -> list[slice]:
    """Slices of at most ``step`` items, and one at least, that together cover ``size`` items."""
    step = max(step, 1)
    return [slice(start, min(start + step, size)) for start in range(0, size, step)]
