"""Scoring documents by how much better a target language model predicts them than a background model.

Cross-entropy difference (Moore and Lewis, 2010): two word bigram models, one
of texts that are wanted and one of the whole corpus, share one vocabulary, all
words of the corpus.  A document's score is the mean, over its words, of the
target model's loss minus the background model's.  The lower it is, the more the
document is like the wanted texts.

The models grow with the corpus, so no machine holds one whole.  Texts are dealt
into slices of a few megabytes.  Each slice sends its distinct words and pairs,
with their counts, to buckets by hash; a bucket adds up the counts of all slices
and returns to each slice the sums of just the words and pairs it asked about.
A frequent word costs its bucket one entry per slice, however often it occurs.
Beyond a few thousand slices a bucket adds up in two steps, first within sets of
slices and then over the sets, so that no task reads an entry from every slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import HASH_BASE, find_words
from orderlens.llm.ragged import offsets_of

SLICE_BYTES = 8 << 20
# A small corpus has this many buckets whatever the session's settings, so that they never change a score.
LEAST_BUCKETS = 256
# Slices whose counts one task adds up.
SET_SLICES = 4096
SMOOTHING = 20.0

# Stand in for the hashes of the boundary between texts and of the count of all words.
BOUNDARY, ALL_WORDS = 1, np.uint64(0)

_COUNTS = "slice int, bucket int, grams array<int>, every array<int>, wanted array<int>"
_SUMS = "slice int, bucket int, every array<float>, wanted array<float>"
# Sums of a set of slices may exceed 32 bits.
_SET_COUNTS = "slice int, bucket int, grams array<int>, every array<double>, wanted array<double>"


def _mix(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, since their upper bits choose the bucket."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(HASH_BASE)
    return hashes ^ (hashes >> np.uint64(29))


class Grams:
    """Words and pairs of neighbouring words of several texts.

    Each text with words begins and ends at a boundary, which counts as a word.
    Word i is followed by word ``after[i]``; ``distinct`` holds the sorted keys
    of all words and pairs, ``word`` and ``pair`` their places in it.  A key's
    upper half is its bucket, its lower half 32 bits of the hash.  Buckets grow in
    number, not in size: at any size of the corpus about one in a thousand words
    and pairs shares its key, and so its counts, with another.
    """

    def __init__(self, texts: pa.Array, n_buckets: int):
        found = find_words(texts, lower=True)
        self.n_words = np.diff(found.bounds)
        begins = found.bounds[:-1][self.n_words > 0]
        words = _mix(np.insert(found.hashes(), begins, BOUNDARY))
        self.text = np.repeat(np.arange(len(texts)), self.n_words + (self.n_words > 0))
        # The last word of a text is followed by the text's own first boundary.
        self.after = np.arange(1, len(words) + 1)
        starts = begins + np.arange(len(begins))
        self.after[np.append(starts, len(words))[1:] - 1] = starts
        pairs = _mix(words * np.uint64(HASH_BASE) + words[self.after])
        hashes = np.concatenate([words, pairs])
        half = np.uint64(32)
        keys = ((hashes >> half) * np.uint64(n_buckets) >> half << half) | (hashes & np.uint64(0xFFFFFFFF))
        self.distinct, places = np.unique(np.append(ALL_WORDS, keys), return_inverse=True)
        self.word, self.pair = places[1 : len(words) + 1], places[len(words) + 1 :]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each distinct word and pair occurs in the chosen texts; the first is the count of all words."""
        here = chosen[self.text]
        size = len(self.distinct)
        counts = np.bincount(self.word[here], minlength=size) + np.bincount(self.pair[here], minlength=size)
        counts[0] += here.sum()
        return counts

    def in_own_text(self, places: np.ndarray) -> np.ndarray:
        """For each word or pair, how often it occurs in its own text."""
        _, inverse, counts = np.unique(self.text * len(self.distinct) + places, return_inverse=True, return_counts=True)
        return counts[inverse]


def _listed(docs: pa.Table, ids: pa.Table) -> np.ndarray:
    """Which documents have a listed id; a null id never is."""
    return pc.is_in(docs["doc_id"], value_set=ids["doc_id"], skip_nulls=True).to_numpy().astype(bool)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _count_slice(n_buckets: int):
    """Counts of a slice's words and pairs, one row for each bucket that has any."""

    def run(docs: pa.Table, ids: pa.Table) -> pa.Table:
        if not docs.num_rows:  # listed ids without documents
            return pa.table({"slice": [], "bucket": [], "grams": [], "every": [], "wanted": []}, _count_schema)
        grams = Grams(docs["text"].combine_chunks(), n_buckets)
        every, wanted = grams.counts(np.ones(docs.num_rows, bool)), grams.counts(_listed(docs, ids))
        bucket = grams.distinct >> np.uint64(32)
        filled, starts = np.unique(bucket, return_index=True)
        offsets = np.append(starts, len(bucket))
        columns = [
            np.full(len(filled), docs["slice"][0].as_py(), np.int32),
            filled.astype(np.int32),
            _lists(offsets, grams.distinct.astype(np.uint32).view(np.int32)),
            _lists(offsets, every.astype(np.int32)),
            _lists(offsets, wanted.astype(np.int32)),
        ]
        return pa.table(columns, _count_schema)

    return run


_count_schema = pa.schema(
    {"slice": pa.int32(), "bucket": pa.int32(), "grams": pa.list_(pa.int32()), "every": pa.list_(pa.int32()), "wanted": pa.list_(pa.int32())}
)


def _add_up(asked: pa.Table) -> pa.Table:
    """Sums over all slices, for each slice in the order in which it asked."""
    _, place = np.unique(_flat(asked["grams"]), return_inverse=True)
    offsets = offsets_of(pc.list_value_length(asked["grams"]).to_numpy())
    sums = [_lists(offsets, np.bincount(place, _flat(asked[c]))[place].astype(np.float32)) for c in ("every", "wanted")]
    return pa.table({"slice": asked["slice"], "bucket": asked["bucket"], "every": sums[0], "wanted": sums[1]})


def _add_up_set(asked: pa.Table) -> pa.Table:
    """Sums of one set of slices, in the form of a slice's own counts; ``slice`` is the number of the set."""
    grams, place = np.unique(_flat(asked["grams"]), return_inverse=True)
    sums = [_lists(np.array([0, len(grams)]), np.bincount(place, _flat(asked[c]), len(grams))) for c in ("every", "wanted")]
    return pa.table({"slice": asked["set"][:1], "bucket": asked["bucket"][:1], "grams": _lists(np.array([0, len(grams)]), grams), "every": sums[0], "wanted": sums[1]})


def _answer_set(asked: pa.Table, sums: pa.Table) -> pa.Table:
    """Hand the sums over all sets, which follow the set's sorted words and pairs, to each slice of the set."""
    _, place = np.unique(_flat(asked["grams"]), return_inverse=True)
    offsets = offsets_of(pc.list_value_length(asked["grams"]).to_numpy())
    found = [_lists(offsets, _flat(sums[c])[place]) for c in ("every", "wanted")]
    return pa.table({"slice": asked["slice"], "bucket": asked["bucket"], "every": found[0], "wanted": found[1]})


def _add_up_buckets(counts: DataFrame, n_slices: int) -> DataFrame:
    """Sums of every bucket for each slice that asked, added up by sets of slices where there are many."""
    n_sets = -(-n_slices // SET_SLICES)
    if n_sets == 1:
        return counts.groupBy("bucket").applyInArrow(_add_up, _SUMS)
    counts = counts.withColumn("set", F.pmod("slice", F.lit(n_sets)))
    of_sets = counts.groupBy("bucket", "set").applyInArrow(_add_up_set, _SET_COUNTS)
    sums = of_sets.groupBy("bucket").applyInArrow(_add_up, _SUMS).withColumnRenamed("slice", "set")
    return counts.groupBy("bucket", "set").cogroup(sums.groupBy("bucket", "set")).applyInArrow(_answer_set, _SUMS)


def document_losses(grams: Grams, every: np.ndarray, wanted: np.ndarray, listed: np.ndarray) -> list[np.ndarray]:
    """Mean loss per word of each text, in nats, by the target and by the background model.

    A text's own words are taken out of the counts first, or rare words would
    give away which texts the target model has learnt from.  A pair's
    probability is smoothed towards the word's own, and that of the target model
    towards the background's.  Background counts are scaled to the target's
    total, so that smoothing weighs the same in both.
    """
    word, pair, after = grams.word, grams.pair, grams.after
    own_word, own_pair = grams.in_own_text(word), grams.in_own_text(pair)
    mine = listed[grams.text]
    length = np.bincount(grams.text, minlength=len(listed))[grams.text]
    share = wanted[0] / max(every[0], 1)

    def without_own(counts: np.ndarray, own: np.ndarray) -> np.ndarray:
        return np.maximum(counts - own, 0)

    def loss(pairs: np.ndarray, before: np.ndarray, alone: np.ndarray) -> np.ndarray:
        by_word = -np.log((pairs + SMOOTHING * alone) / (before + SMOOTHING))
        return np.bincount(grams.text, by_word, len(listed)) / np.maximum(grams.n_words + 1, 1)

    background = every[word[after]] / max(every[0], 1)
    target = without_own(wanted[word], mine * own_word)
    alone = (target[after] + SMOOTHING * background) / (without_own(wanted[0], mine * length) + SMOOTHING)
    return [
        loss(without_own(wanted[pair], mine * own_pair), target, alone),
        loss(share * without_own(every[pair], own_pair), share * without_own(every[word], own_word), background),
    ]


def _score_slice(n_buckets: int, schema: pa.Schema):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return schema.empty_table()
        sums = found.filter(pc.is_valid(found["bucket"])).sort_by("bucket")
        listed = _listed(docs, found.filter(pc.is_null(found["bucket"])))
        grams = Grams(docs["text"].combine_chunks(), n_buckets)
        target, background = document_losses(grams, _flat(sums["every"]).astype(float), _flat(sums["wanted"]).astype(float), listed)
        return pa.table([docs["doc_id"], grams.n_words, target, background, target - background], schema)

    return run


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Score every document by a model of the documents that ``target_ids`` lists and one of all documents.

    Both tables have the column ``id_col``.  Returns one row per document:
    ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss`` per word,
    the end of the text counting as one, and their difference ``score``.
    Documents without words, null texts among them, have losses and score 0.
    Documents with a null id are scored but never listed; ids that no document
    has change nothing, nor do repeated ones.  Without listed documents all
    scores are 0.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    ids = target_ids.select(F.col(id_col).cast(id_type).alias("doc_id")).where("doc_id is not null").distinct()

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // slice_bytes))
    n_buckets = max(LEAST_BUCKETS, -(-size // slice_bytes))
    # Documents without an id are dealt by their texts.
    place = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id"))
    texts = rows.select(F.pmod(F.coalesce(place, F.xxhash64("text")), F.lit(n_slices)).cast("int").alias("slice"), "doc_id", "text")
    ids = ids.select(F.pmod(place, F.lit(n_slices)).cast("int").alias("slice"), "doc_id")

    counts = texts.groupBy("slice").cogroup(ids.groupBy("slice")).applyInArrow(_count_slice(n_buckets), _COUNTS)
    found = _add_up_buckets(counts, n_slices).unionByName(ids, allowMissingColumns=True)
    result = f"doc_id {id_type.simpleString()}, n_words long, target_loss double, background_loss double, score double"
    schema = spark.createDataFrame([], result).toArrow().schema
    return texts.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(_score_slice(n_buckets, schema), result)
