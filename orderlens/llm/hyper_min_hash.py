"""Near-duplicate documents by the share of word shingles they have in common.

Each document's set of shingles is sketched by HyperMinHash (Yu and Weber, 2017):
the smallest hash of each of ``REGISTERS`` buckets is stored as its number of
leading zeros and the few bits after them.  Bands of equal registers bring
similar documents together.  The share of equal registers, corrected for those
that are equal by accident, then tells which of them may be near enough, and
full sets of shingles confirm it.

The work is done on distinct sets, so exact copies cost nothing.  Near copies are
never listed as pairs: a task that finds a group of them names one link per
document, and groups larger than a task's share are dealt out as pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import find_words, key_groups, mix, text_slices
from orderlens.llm.components import connected_components
from orderlens.llm.ragged import offsets_of

BAND_ROWS = 5
BANDS = 26
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
# Deviations of the estimate below the similarity asked for that still lead to a full comparison.
DEVIATIONS = 4.5
# Rows and shingles of one group that a task compares with each other at once.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 20

# Where each register looks for a hash if its own bucket is empty, in this order.
BORROW_FROM = np.argsort(np.random.default_rng(12).random((REGISTERS, REGISTERS)), axis=1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of lower-cased words.

    A text with fewer words has one shingle of all of them, one without any none.
    """
    found = find_words(texts, lower=True)
    counts = np.diff(found.bounds)
    at = np.arange(found.bounds[-1])
    begins, ends = np.repeat(found.bounds[:-1], counts), np.repeat(found.bounds[1:], counts)
    whole = (at + words <= ends) | (at == begins)
    at, ends = at[whole], ends[whole]
    hashes, of_word = np.zeros(len(at), np.uint64), found.hashes()
    for i in range(words):
        inside = at + i < ends
        hashes[inside] = mix(hashes[inside] ^ of_word[at[inside] + i])
    bounds = np.searchsorted(at, found.bounds).tolist()
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row per set; those of an empty set are zero.

    A register whose bucket is empty takes the hash of another one, chosen by
    its own fixed order, so that small sets too agree in as many registers as
    they have elements in common.
    """
    edges = (np.arange(REGISTERS + 1) * (2**64 // REGISTERS)).astype(np.uint64)
    least, filled = np.zeros((len(sets), REGISTERS), np.uint64), np.zeros((len(sets), REGISTERS), bool)
    for i, hashes in enumerate(sets):
        if len(hashes):
            places = np.searchsorted(hashes, edges)
            filled[i] = places[1:] > places[:-1]
            least[i] = hashes[np.minimum(places[:-1], len(hashes) - 1)] - edges[:-1]
    row, register = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for order in BORROW_FROM.T:
        source = order[register]
        found = filled[row, source]
        least[row[found], register[found]] = least[row[found], source[found]]
        row, register = row[~found], register[~found]
        if not len(row):
            break
    # Floats give the place of the leading one and the bits after it.
    part, size = np.frexp(least.astype(np.float64) * (REGISTERS / 2**64))
    after = ((2 * part - 1) * (1 << MANTISSA_BITS)).clip(0, (1 << MANTISSA_BITS) - 1)
    zeros = (-size).clip(0, 62)
    return np.where(filled.any(axis=1)[:, None], (zeros << MANTISSA_BITS) + after.astype(np.int64), 0).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A hash of each band of registers, one row per sketch."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for i in range(BAND_ROWS):
        keys = mix(keys ^ registers[:, i::BAND_ROWS].astype(np.uint64))
    return keys.view(np.int64)


def similarity(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets of ``n`` and ``m`` elements that agree in ``equal`` registers.

    Registers of unrelated hashes are equal if both smallest ones fall between the
    same two values that a register can tell apart.
    """
    n, m = n / REGISTERS, m / REGISTERS
    accident = np.zeros(len(equal))
    for zeros in range(40):
        high, width = 2.0**-zeros, 2.0 ** -(zeros + 1 + MANTISSA_BITS)
        accident += width * (np.exp(-(n + m) * high / 2) - np.exp(-(n + m) * high))
    accident *= n * m / np.maximum(n + m, 1e-9)
    return (equal / REGISTERS - accident) / (1 - accident)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest, registers and band keys of each document's set of shingles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            sets = shingle_sets(rows["text"], words)
            registers = sketch(sets)
            keys = pa.array(band_keys(registers).ravel())
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                    "bands": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys),
                }
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>")


def deal_in_blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Copy the rows of groups with several blocks so that every two of them meet under one ``key``."""
    own = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    return rows.withColumn("key", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other")


def by_key(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Send rows with equal ``key`` to one task, next to each other."""
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(count, "key").sortWithinPartitions("key").mapInArrow(run, schema)


def star_links(node: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Instead of links between places ``a`` and ``b``, one from each linked node to the smallest that it reaches."""
    order = np.argsort(node, kind="stable")
    label = np.argsort(order)
    rank = label.copy()
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            break
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
    moved = label != rank
    return pa.record_batch({"a": node[moved], "b": node[order[label[moved]]]})


def likely_links(sets: DataFrame, least: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets sharing a band whose estimated similarity is at least ``least``.

    ``sets`` has the smallest document ``node`` of each distinct set with its sketch.
    """
    keyed = sets.select("node", F.explode("bands").alias("band"))
    # Similar sets share many bands; those with the same members are compared once.
    members = (F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"members_{i}") for i in range(2))
    crowded = keyed.groupBy("band").agg(F.count("*").alias("size"), *members).where("size > 1")
    crowded = crowded.groupBy("size", "members_0", "members_1").agg(F.min("band").alias("band"))
    crowded = crowded.select("band", F.ceil(F.col("size") / block_rows).alias("blocks"))
    met = deal_in_blocks(keyed.join(crowded, "band"), "band", "blocks").select("key", "node")
    met = met.join(sets.select("node", "n_shingles", "registers"), "node")

    def link(rows: pa.Table) -> pa.RecordBatch:
        key, node, size = (rows[c].to_numpy() for c in ("key", "node", "n_shingles"))
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        found = [np.zeros((2, 0), np.int64)]
        step, left = 1, np.flatnonzero(key[1:] == key[:-1])
        while len(left):
            for some in np.array_split(left, len(left) // 65_536 + 1):
                equal = (registers[some] == registers[some + step]).sum(axis=1)
                some, equal = some[equal >= least * REGISTERS], equal[equal >= least * REGISTERS]
                near = some[similarity(equal, size[some], size[some + step]) >= least]
                found.append(np.stack([near, near + step]))
            step += 1
            left = left[left + step < len(key)]
            left = left[key[left] == key[left + step]]
        return star_links(node, *np.concatenate(found, axis=1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            yield link(rows)

    return by_key(met, run, "a long, b long")


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, many groups at a time, none of them divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch["key"].to_numpy()
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (held and held[-1]["key"][-1].as_py() != key[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def near_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose intersection is at least ``percent`` of their union.

    Each set is compared with all others, apart from those already connected to
    more than half of them: what is near one of these is found from its own side.
    """
    if len(sets) == 2:  # most groups
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared) else []
    sizes = np.array([len(s) for s in sets])
    offsets = offsets_of(sizes)
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    label, marked, links, main = np.arange(len(sets)), np.zeros(len(distinct), bool), [], None
    for i in range(len(sets)):
        if main is None and 2 * (label == label[i]).sum() > len(sets):
            main = i
        if main is not None and label[i] == label[main]:
            continue
        own = codes[offsets[i] : offsets[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], offsets[:-1], dtype=np.int64)
        marked[own] = False
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        links += [(i, j) for j in np.flatnonzero(near).tolist() if j != i]
        joined = np.isin(label, label[near])
        label[joined] = label[joined].min()
    return links


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links that connect all documents of a group whose full sets are near enough.

    ``groups`` has ``node``, the document's id, its ``group`` and ``n_shingles``.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("rows") / block_rows), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    placed = groups.join(sizes.select("group", F.least("rows", blocks).alias("blocks")), "group").select("node", "group", "blocks")

    def to_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(rows["text"], words)], pa.binary())
            yield pa.record_batch({**{c: rows[c] for c in ("node", "group", "blocks")}, "shingles": sets})

    texts = docs.withColumnRenamed("doc_id", "node").join(placed, "node").select("node", "group", "blocks", "text")
    sets = texts.mapInArrow(to_sets, "node long, group long, blocks long, shingles binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in key_groups(batches, "key"):
            if rows.num_rows > 1:
                links = near_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]], percent)
                a, b = np.array(links, np.int64).reshape(-1, 2).T
                yield star_links(rows["node"].to_numpy(), a, b)

    return by_key(deal_in_blocks(sets, "group", "blocks").select("key", "node", "shingles"), run, "a long, b long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 85, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group documents linked, directly or over others, by sets of shingles with ``percent`` of their union in common.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest id in its group, and ``kept``, whether that is its own.  Texts that
    are null, empty or blank have no shingles and are linked with nothing.  Rows
    with a null id belong to the group of documents with the same shingles; if
    there are none, their ``component_id`` is null and they are kept.  Rows that
    share an id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = sketches(docs, words).checkpoint()
    sets = prints.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"), F.first("bands").alias("bands")
    )
    sets = sets.checkpoint()
    named = sets.where("node is not null")

    share = percent / 100
    likely = likely_links(named, share - DEVIATIONS * (share * (1 - share) / REGISTERS) ** 0.5, block_rows)
    likely = connected_components(likely, "a", "b").select("node", F.col("component").alias("group"))
    groups = likely.unionByName(likely.select(F.col("group").alias("node"), "group").distinct())
    groups = groups.join(named.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
    links = confirmed_links(docs, groups, words, percent, block_rows)

    roots = connected_components(links, "a", "b")
    of_set = sets.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    found = prints.select("doc_id", "n_shingles", "digest").join(of_set, "digest", "left").withColumn("component_id", component)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
