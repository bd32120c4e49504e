"""Fingerprints of texts that stay alike under edits and change when passages move.

Order MinHash (Marçais et al., 2019): each component of a fingerprint picks the
few smallest k-mers of the text under its own order, keeps them in the sequence
in which they stand in the text, and hashes that tuple.  A k-mer that occurs
again counts as another one, by its occurrence number.  The share of equal
components of two fingerprints estimates how close their texts are in edit
distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import mix, text_bytes, text_slices

KMER_BYTES = 8
COMPONENTS = 64
TUPLE = 2
DIGITS = 4

# Each component's order: the upper half of a k-mer's hash times its own odd number, modulo 2**32.
ORDERS = np.random.default_rng(7).integers(0, 2**32, (COMPONENTS, 1), np.uint32) | np.uint32(1)
# K-mers that are put in order at once, which bounds the memory for it.
BLOCK = 4096
# The low bits of a sorted hash that hold the k-mer's place.
PLACE_BITS = np.uint64(24)


def number_repeats(hashes: np.ndarray) -> np.ndarray:
    """Turn the hashes of k-mers, in text order, into hashes of k-mer and occurrence number."""
    count, places = len(hashes), np.uint64((1 << int(PLACE_BITS)) - 1)
    if count <= int(places):
        keys = np.sort((hashes & ~places) | np.arange(count, dtype=np.uint64))
        place = (keys & places).astype(np.int64)
    else:
        keys = hashes >> PLACE_BITS
        place = np.argsort(keys, kind="stable")
        keys = keys[place] << PLACE_BITS
    first = np.flatnonzero(np.append(True, (keys[1:] ^ keys[:-1]) > places))
    occurrence = np.empty(count, np.uint64)
    occurrence[place] = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    return mix(hashes + occurrence * np.uint64(0xD1342543DE82EF95))


def smallest(numbered: np.ndarray) -> np.ndarray:
    """Places of the ``TUPLE`` smallest k-mers under each component's order, in text order."""
    upper = (numbered >> np.uint64(32)).astype(np.uint32)
    component = np.arange(COMPONENTS)
    values, places = [], []
    for start in range(0, len(upper), BLOCK):
        keys = upper[None, start : start + BLOCK] * ORDERS
        for _ in range(min(TUPLE, keys.shape[1])):
            least = keys.argmin(axis=1)
            values.append(keys[component, least])
            places.append(start + least)
            keys[component, least] = np.iinfo(np.uint32).max
    values, places = np.stack(values, axis=1), np.stack(places, axis=1)
    if values.shape[1] > TUPLE:
        places = np.take_along_axis(places, np.argsort(values, axis=1, kind="stable")[:, :TUPLE], axis=1)
    return np.sort(places, axis=1)


def order_min_hash(data: np.ndarray) -> np.ndarray:
    """The components of one text's fingerprint, from its UTF-8 bytes.

    A text shorter than a k-mer is one, filled up with zeros.
    """
    count = max(1, len(data) - KMER_BYTES + 1)
    padded = np.zeros(count + KMER_BYTES, np.uint8)
    padded[: len(data)] = data
    kmers = np.ndarray(count, "<u8", padded, strides=1)
    numbered = number_repeats(mix(kmers))
    tuples = np.zeros(COMPONENTS, np.uint64)
    for column in numbered[smallest(numbered)].T:
        tuples = mix(tuples ^ column)
    return tuples


def fingerprint(data: np.ndarray) -> str:
    """The fingerprint of a text's UTF-8 bytes as ``DIGITS`` hex digits per component."""
    return (order_min_hash(data) >> np.uint64(64 - 4 * DIGITS)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGITS // 2 :].tobytes().hex()


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints of the whole texts; ``columns`` maps each to its new name.

    Null texts count as empty.  Equal texts have equal fingerprints.  All other
    columns stay, apart from those already named like a new one.
    """
    texts: Sequence[str] = list(columns)
    others = [c for c in docs.columns if c not in columns and c not in columns.values()]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), *(F.coalesce(F.col(f"`{t}`"), F.lit("")).alias(columns[t]) for t in texts))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, columns[texts[0]]):
            made = []
            for text in texts:
                data, offsets = text_bytes(part[columns[text]])
                offsets = offsets.tolist()
                made.append(pa.array([fingerprint(data[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string()))
            yield pa.record_batch([*(part[c] for c in others), *made], [*others, *columns.values()])

    return rows.mapInArrow(run, rows.schema)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of equal components of two fingerprints, from 0 to 1."""
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    starts = F.sequence(F.lit(1), F.lit(COMPONENTS * DIGITS), F.lit(DIGITS))
    same = F.filter(starts, lambda i: left.substr(i, F.lit(DIGITS)) == right.substr(i, F.lit(DIGITS)))
    return F.size(same) / COMPONENTS
