"""Rows of unequal length in flat arrays: row i is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def take_rows(offsets: np.ndarray, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows, repeats allowed, as new offsets and values."""
    lengths = np.diff(offsets)[rows]
    taken = offsets_of(lengths)
    at = np.repeat(offsets[rows] - taken[:-1], lengths)
    at += np.arange(len(at))
    return taken, values[at]
