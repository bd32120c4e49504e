"""Arrow batches in a task: whole texts as numpy arrays, in slices of bounded size, and rows by key.

Spark hands a task its rows as Arrow batches.  These helpers cut them into
slices of a few megabytes, so that a task's memory does not depend on how many
rows a batch holds, and find the words of a slice without a Python loop.
A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# An odd multiplier that spreads hashes over all 64 bits.
HASH_BASE = 0x9E3779B97F4A7C15

# Words are hashed 8 bytes at a time; the rest of a longer word is digested at once.
HASH_STEPS = 8
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers, different for each."""
    x = (x + np.uint64(HASH_BASE)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: space, and tab to carriage return."""
    return (data == 0x20) | ((data - np.uint8(0x09)) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII letters or belong to characters beyond ASCII."""
    return (((data | 0x20) - np.uint8(0x61)) < 26) | (data >= 0x80)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return data + (((data - np.uint8(0x41)) < 26).view(np.uint8) << 5)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if not len(lengths):
            continue
        stretch = (np.cumsum(lengths) - lengths) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(lengths)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the runs of equal values."""
    if not len(values):
        return []
    cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return [*zip([0, *cuts], [*cuts, len(values)])]


def key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """Rows sorted by an integer key, one group of equal keys at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start, end in runs(batch[key].to_numpy()):
            part = batch.slice(start, end - start)
            if held and held[0][key][0] != part[key][0]:
                yield held[0][key][0].as_py(), pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield held[0][key][0].as_py(), pa.Table.from_batches(held)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets where each text begins; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of several texts: word i is ``data[starts[i]:ends[i]]``, text t has words ``bounds[t]:bounds[t + 1]``.

    Within a text, neighbouring words are separated by exactly one space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, words: np.ndarray | None = None, most_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every slice and process.

        Only of the given words, and of their first ``most_bytes``, if those are set.
        """
        starts, ends = (self.starts, self.ends) if words is None else (self.starts[words], self.ends[words])
        ends = ends if most_bytes is None else np.minimum(ends, starts + most_bytes)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)  # the 8 bytes from each place on
        hashes = mix((ends - starts).astype(np.uint64))
        left, at, stop = np.arange(len(starts)), starts, ends
        for _ in range(HASH_STEPS):
            hashes[left] = mix(hashes[left] ^ (eights[at] & FIRST_BYTES[np.minimum(stop - at, 8)]))
            more = stop - at > 8
            left, at, stop = left[more], at[more] + 8, stop[more]
            if not len(left):
                break
        for i, a, b in zip(left.tolist(), at.tolist(), stop.tolist()):
            rest = int.from_bytes(hashlib.blake2b(self.data[a:b].tobytes(), digest_size=8).digest(), "little")
            hashes[i : i + 1] = mix(hashes[i : i + 1] ^ np.uint64(rest))
        return hashes

    def pick(self, words: np.ndarray) -> list[str]:
        """The given words as strings."""
        data = self.data.tobytes()
        return [data[a:b].decode() for a, b in zip(self.starts[words].tolist(), self.ends[words].tolist())]


def find_words(texts: pa.Array, lower: bool = False, letters_only: bool = False) -> Words:
    """Find the words of each text.

    ``lower`` turns A-Z into a-z; ``letters_only`` takes ASCII signs and digits for white space too.
    """
    data, offsets = text_bytes(texts)
    space = ~is_letter(data) if letters_only else is_space(data)
    first = ~space
    first[1:] &= space[:-1]
    last = ~space
    last[:-1] &= space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = ~space[inner]
    last[inner - 1] = ~space[inner - 1]
    keep = ~space
    keep[1:] |= ~space[:-1]  # the space after a word
    bounds = np.searchsorted(np.flatnonzero(first), offsets)
    data = data[keep]
    data = lower_case(data) if lower else data
    data[space[keep]] = 0x20
    return Words(data, np.flatnonzero(first[keep]), np.flatnonzero(last[keep]) + 1, bounds)
