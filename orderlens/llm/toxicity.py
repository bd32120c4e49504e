"""Toxicity of documents, scored by a classifier that must not react to the mention of a group.

The classifier is a logistic regression on which words and word beginnings a
text holds.  During training, sentences that mention a group of people are
copied with the group swapped for another, and any change of score between the
two is penalised.  Weight thus moves from the groups' names to the words that
are abusive whoever they are aimed at.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import find_words, text_slices

MOST_TRAINING_ROWS = 10_000
LEAST_DEVIATION = 4.5
STEMS = (4, 5, 6)

# Names of groups of people; each may be swapped for another of its row.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("transgender", "cisgender"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
)


@dataclass
class ToxicityModel:
    """Weights of the features, by ascending hash."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        text, feature = held_features(texts, self.features)
        return 1 / (1 + np.exp(-(self.base + np.bincount(text, self.weights[feature], len(texts)))))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as positions of the texts and 64-bit hashes.

    Features are the text's words, as runs of letters in lower case, and the
    first bytes of longer words, which stand for their stems.
    """
    found = find_words(texts, lower=True, letters_only=True)
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    lengths = found.ends - found.starts
    texts_, hashes = [text], [found.hashes()]
    for stem in STEMS:
        longer = lengths > stem
        texts_.append(text[longer])
        hashes.append(found.hashes(longer, stem) ^ np.uint64(stem))
    text, hashes = np.concatenate(texts_), np.concatenate(hashes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    return text[new], hashes[new]


def held_features(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the given features, in ascending order, each text holds: positions of texts and features."""
    text, hashes = text_features(texts)
    if not len(features):
        return text[:0], text[:0]
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    held = features[at] == hashes
    return text[held], at[held]


def swap_terms(sentence: str, groups: Sequence[Sequence[str]]) -> str:
    """The sentence with every group term replaced by the next one of its row."""
    other = {term: row[(i + 1) % len(row)] for row in groups for i, term in enumerate(row)}
    return re.sub(r"[^\W\d_]+", lambda word: other.get(word[0].lower(), word[0]), sentence)


@dataclass
class SparseRows:
    """A matrix kept as its nonzero entries, so that its size follows the texts and not the number of features."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Weighted sum of each row."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def back(self, amounts: np.ndarray) -> np.ndarray:
        """Sum of each column, with its rows taken by amounts."""
        return np.bincount(self.column, self.value * amounts[self.row], self.shape[1])


def fit(
    held: SparseRows, labels: np.ndarray, counts: np.ndarray, swapped: SparseRows, sentences: np.ndarray, penalty: float, ridge: float = 1e-4, steps: int = 40
) -> np.ndarray:
    """Logistic regression by Newton steps; returns the weights, the constant last.

    ``held`` has a 0/1 column per feature, and each of its rows stands for
    ``counts`` equal texts.  ``swapped`` has the features of sentences minus those
    of their swapped copies; each of its rows stands for as many ``sentences``
    with the same difference.  ``penalty`` weighs the mean
    squared change of score between the two.  Both labels count equally.
    """
    share = counts * np.where(labels == 1, 0.5 / counts[labels == 1].sum(), 0.5 / counts[labels == 0].sum())
    fixed = np.append(np.full(held.shape[1], ridge), 1e-9)
    weight = penalty * sentences / max(sentences.sum(), 1)
    changes = np.bincount(swapped.column, weight[swapped.row], held.shape[1])

    def pull(weights: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        fair = swapped.back(weight * swapped.times(weights[:-1]))
        return np.append(held.back(amounts) + fair, amounts.sum()) + fixed * weights

    weights = np.zeros(held.shape[1] + 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(held.times(weights[:-1]) + weights[-1], -30, 30)))
        slope = pull(weights, share * (chance - labels))
        bend = share * np.maximum(chance * (1 - chance), 1e-6)
        scale = np.append(held.back(bend) + changes, bend.sum()) + fixed
        step = solve(lambda v: pull(v, bend * (held.times(v[:-1]) + v[-1])), slope, scale)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return weights


def solve(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, scale: np.ndarray, closeness: float = 1e-4) -> np.ndarray:
    """Solve a symmetric system by conjugate gradients; ``scale`` is the diagonal of its matrix."""
    found, rest = np.zeros(len(right)), right
    ahead = near = rest / scale
    size = first = rest @ near
    for _ in range(10 * len(right)):
        if size <= closeness**2 * first:
            break
        moved = times(ahead)
        length = size / (ahead @ moved)
        found, rest = found + length * ahead, rest - length * moved
        near = rest / scale
        size, before = rest @ near, size
        ahead = near + size / before * ahead
    return found


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalty: float = 1.0,
    most_rows: int = MOST_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the classifier to labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a 0/1
    ``label``.  At most ``most_rows`` rows of each label are used, picked by hashes,
    and all of their sentences with a group term.  Only numbers of features reach
    the driver, no texts.  Null ids and labels are left out.  Without rows of both labels, every text gets the
    share of label 1 as its score.

    Copies of a text count once, so that the ordinary words of a text copied
    often do not pass for signs of its label.  Features are all those whose share
    among toxic texts exceeds that among others by at least ``LEAST_DEVIATION``
    standard deviations, so that a text without any scores like the clean ones.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    no, yes = counts.get(0, 0), counts.get(1, 0)
    prior = float(np.log((yes + 1) / (no + 1)))
    if not no or not yes:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    picked = [known.where(F.col("label") == y).orderBy(*by_hash).limit(most_rows) for y in (0, 1)]
    # The hint is safe: the sample's size is bounded by most_rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("label", "text")
    sample = sample.distinct().checkpoint()
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    no, yes = counts.get(0, 0), counts.get(1, 0)
    if not no or not yes:  # the documents of one label are missing
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            text, hashes = text_features(part["text"])
            toxic = part["label"].to_numpy()[text]
            found, at = np.unique(hashes, return_inverse=True)
            yes = np.bincount(at, toxic, len(found)).astype(np.int64)
            yield pa.record_batch({"feature": found.view(np.int64), "yes": yes, "no": np.bincount(at, minlength=len(found)) - yes})

    share = (F.col("yes") + F.col("no")) / (no + yes)
    deviation = (F.col("yes") / yes - F.col("no") / no) / F.sqrt(share * (1 - share) * (1 / yes + 1 / no) + 1e-12)
    features = sample.mapInArrow(count, "feature long, yes long, no long").groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    chosen = features.where(deviation >= LEAST_DEVIATION).select("feature").toArrow()["feature"]
    chosen = np.sort(chosen.to_numpy().astype(np.int64).view(np.uint64))

    def hold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            text, feature = held_features(part["text"], chosen)
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
            held = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.record_batch({"label": part["label"], "held": held})

    # Most texts hold no feature at all or the same few.
    alike = sample.mapInArrow(hold, "label int, held array<int>").groupBy("label", "held").count().orderBy("label", "held").toArrow()
    row, column = _entries(alike["held"])
    held = SparseRows(row, column, np.ones(len(row), np.int8), (len(alike), len(chosen)))
    terms = "|".join(re.escape(term) for row in groups for term in row)
    sentences = sample.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence")).where(F.col("sentence").rlike(rf"(?i)\b({terms})\b"))

    def swap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "sentence"):
            other = pa.array([swap_terms(s, groups) for s in part["sentence"].to_pylist()], pa.string())
            yield pa.record_batch({"changes": _changes(part["sentence"], other, chosen)})

    sentences = sentences.where(F.lit(bool(terms))).distinct()
    changes = sentences.mapInArrow(swap, "changes array<int>").groupBy("changes").count().orderBy("changes").toArrow()
    row, change = _entries(changes["changes"])
    swapped = SparseRows(row, np.abs(change) - 1, np.sign(change), (len(changes), len(chosen)))
    counts = (table["count"].to_numpy().astype(float) for table in (alike, changes))
    weights = fit(held, alike["label"].to_numpy(), next(counts), swapped, next(counts), penalty)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def _entries(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of each entry of a column of lists."""
    lists = lists.combine_chunks()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy().astype(np.int64)


def _changes(before: pa.Array, after: pa.Array, features: np.ndarray) -> pa.Array:
    """Numbers, from 1, of the features that each text has and its changed copy lacks, and negative ones for the reverse."""
    width = max(len(features), 1)
    old, new = (text * width + feature for text, feature in (held_features(texts, features) for texts in (before, after)))
    changed = np.setxor1d(old, new, assume_unique=True)
    bounds = np.searchsorted(changed // width, np.arange(len(before) + 1))
    signed = (changed % width + 1) * np.where(np.isin(changed, old), 1, -1)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(signed, pa.int32()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Replace the text column by the probability that the document is toxic.

    Null, empty and blank texts get the score of a text without any known word.
    All other columns stay, apart from one already named ``score_col``.
    """
    others = [c for c in docs.columns if c not in (text_col, score_col)]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text_col}`").alias(score_col))
    schema = rows.withColumn(score_col, F.lit(0.0)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, score_col):
            yield pa.record_batch([*(part[c] for c in others), pa.array(model.score(part[score_col]))], [*others, score_col])

    return rows.mapInArrow(run, schema)
