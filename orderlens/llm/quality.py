"""Quality of documents, scored by boosted trees over statistics of their whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import find_words, text_bytes, text_slices
from orderlens.llm.boosting import BoostedTrees, train
from orderlens.llm.ragged import offsets_of

MOST_TRAINING_ROWS = 20_000

# Bytes whose share of a text is a statistic of its own.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_ends": b"\n",
    "stops": b".?!",
    "commas": b",;:'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "other_alphabets": bytes(range(128, 256)),
}

STATISTICS = [
    "log_bytes", "log_words", "word_length", "long_words", "short_words", "distinct_words",
    "same_as_last_word", "same_as_earlier_words", "capital_words", *BYTE_CLASSES,
]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are of its words or bytes, and 0 for an empty text."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    found = find_words(texts)
    words = np.diff(found.bounds)
    lengths, hashes = found.ends - found.starts, found.hashes()
    text = np.repeat(np.arange(len(words)), words)

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, len(words)) / np.maximum(words, 1)

    def repeats(distance: int) -> np.ndarray:
        same = np.zeros(len(hashes), bool)
        same[distance:] = (hashes[distance:] == hashes[:-distance]) & (text[distance:] == text[:-distance])
        return same

    _, firsts = np.unique(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
    first_met = np.zeros(len(hashes))
    first_met[firsts] = 1
    first_byte = found.data[found.starts]
    columns = [
        np.log1p(sizes), np.log1p(words), per_word(lengths), per_word(lengths > 14), per_word(lengths < 4), per_word(first_met),
        per_word(repeats(1)), per_word(repeats(2) | repeats(3) | repeats(4) | repeats(5)), per_word((first_byte >= 65) & (first_byte <= 90)),
    ]
    for members in BYTE_CLASSES.values():
        belongs = np.zeros(256, np.uint8)
        belongs[list(members)] = 1
        columns.append(np.diff(offsets_of(belongs[data])[offsets]) / np.maximum(sizes, 1))
    return np.stack(columns, axis=1)


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> BoostedTrees:
    """Fit the classifier to labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a 0/1
    ``label``.  At most ``most_rows`` labelled rows are used, picked by a hash of
    their id; only their statistics reach the driver.  Null ids and labels are
    left out.
    """
    picked = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    # The hint is safe: the sample's size is bounded by most_rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = text_statistics(part["text"])
            yield pa.record_batch({"label": part["label"], **{f"s{i}": column for i, column in enumerate(values.T)}})

    names = [f"s{i}" for i in range(len(STATISTICS))]
    found = rows.mapInArrow(run, "label int, " + ", ".join(f"{n} double" for n in names)).toPandas()
    found = found.sort_values([*names, "label"])  # rows arrive in any order; the model must not depend on it
    return train(found[names].to_numpy(float), found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Replace the text column by the probability that the document is a good one.

    Null, empty and blank texts get a score like any other.  All other columns
    stay, apart from one already named ``score_col``.
    """
    others = [c for c in docs.columns if c not in (text_col, score_col)]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text_col}`").alias(score_col))
    schema = rows.withColumn(score_col, F.lit(0.0)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, score_col):
            scores = model.score(text_statistics(part[score_col]))
            yield pa.record_batch([*(part[c] for c in others), pa.array(scores)], [*others, score_col])

    return rows.mapInArrow(run, schema)
