"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint of its word shingles.  Two documents are
linked if their fingerprints differ in few bits.  Candidate pairs come from a
covering family of bit masks: every pair within the radius agrees on all kept
bits of at least one mask, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import find_words, text_slices
from orderlens.llm.columns import unused_name
from orderlens.llm.components import connected_components

BITS = 64
HASH_SEED = 42
# Fingerprints of one bucket that a task compares with each other at once.
# Larger buckets are dealt out as pairs of blocks of this size.
BLOCK_ROWS = 512


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``words`` lower-cased words; returns hashes and their texts' positions.

    A text with fewer words gives one shingle of all of them, one without any gives none.
    """
    found = find_words(texts, lower=True)
    counts = np.diff(found.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text))
    begins, ends = found.bounds[text], found.bounds[text + 1]
    whole = (at + words <= ends) | (at == begins)
    at, text = at[whole], text[whole]
    data, digest = found.data.tobytes(), xxhash.xxh64_intdigest
    starts = found.starts[at].tolist()
    stops = found.ends[np.minimum(at + words, ends[whole]) - 1].tolist()
    hashes = np.fromiter((digest(data[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(at))
    return hashes, text


def simhash(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Fingerprint per text: a bit is 1 if it is set in over half of the text's hashes; without hashes 0."""
    ones = np.zeros((texts, BITS), np.int64)
    for start in range(0, len(hashes), 1 << 17):
        block, of = hashes[start : start + (1 << 17)], text[start : start + (1 << 17)]
        bits = np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        firsts = np.flatnonzero(np.diff(of, prepend=-1))
        ones[of[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int64)
    over_half = 2 * ones > np.bincount(text, minlength=texts)[:, None]
    return np.packbits(over_half, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, others: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``bits`` (as a signed long) and any other long columns named of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            prints = simhash(*shingle_hashes(rows["text"], words), rows.num_rows)
            yield pa.record_batch({"doc_id": rows["doc_id"], "bits": pa.array(prints.view(np.int64)), **{c: rows[c] for c in others}})

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *others)
    return narrow.mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", "bits", *others)))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bit masks of which at least one avoids any given ``radius`` bit positions.

    Every position gets a nonzero vector of ``radius + 1`` bits, every mask
    likewise; a mask keeps the positions whose vector has an odd overlap with
    its own.  ``radius`` vectors never span the whole space, so some mask is
    orthogonal to all of them (Pagh, 2016).
    """
    size = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if ((i % size + 1) & v).bit_count() % 2) for v in range(1, size + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_stars(group: np.ndarray, bits: np.ndarray, node: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of the same group within ``radius`` bits; rows are sorted by group.

    Returns, instead of all pairs, one link from each linked row to the
    smallest node that it reaches within the group.
    """
    order = np.argsort(node, kind="stable")
    rank = np.argsort(order)
    label, bits = rank.copy(), bits.view(np.uint64)
    links = []
    step, left = 1, np.flatnonzero(group[1:] == group[:-1]) if len(group) else np.zeros(0, int)
    while len(left):
        near = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= radius]
        links.append(np.stack([near, near + step]))
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
    if not links:
        return node[:0], node[:0]
    a, b = np.concatenate(links, axis=1)
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            break
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
    moved = label != rank
    return node[moved], node[order[label[moved]]]


def fingerprint_links(nodes: DataFrame, radius: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose fingerprints differ in at most ``radius`` bits.

    ``nodes`` holds ``node`` and its distinct ``bits``.  Not every pair is
    listed, but linked fingerprints always end in one component.
    """
    tables = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(covering_masks(radius))))
    keyed = nodes.select("node", "bits", F.explode(tables).alias("bucket"))
    # Buckets beyond one block: each row meets every block once, in pairs of blocks.
    large = keyed.groupBy("bucket").count().where(F.col("count") > block_rows)
    large = large.select("bucket", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = keyed.join(large, "bucket", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
    dealt = dealt.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "bits", "node")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in ("group", "bits", "node")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            a, b = near_stars(*rows[:, :cut], radius)
            rest = rows[:, cut:]
            yield pa.record_batch({"a": a, "b": b})
        if rest is not None:
            a, b = near_stars(*rest, radius)
            yield pa.record_batch({"a": a, "b": b})

    count = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(count, "group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents linked, directly or over others, by fingerprints within ``radius`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in its group, its own included.
    Texts that are null, empty or blank have fingerprint zero and are linked
    like any other.  Rows with a null id get a fingerprint and the id of the
    group their text falls in, or null if no other document is in it.
    """
    prints = fingerprints(docs, id_col, text_col, words).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    links = fingerprint_links(nodes.where("node is not null"), radius)
    roots = connected_components(links, "a", "b")
    groups = nodes.join(roots, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: the one with the smallest id, null last.

    Ids may be repeated or null, so groups are made of fingerprints and rows are
    told apart by a hash of all their columns.  It also decides between rows with
    the same id; of equal rows one stays.
    """
    row = unused_name(docs, "row_hash")
    keyed = docs.withColumn(row, F.xxhash64(*docs.columns))
    hashed = keyed.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(row).alias("__row"))
    prints = fingerprints(hashed, "id", "text", words, ["__row"]).groupBy("bits", "doc_id", "__row").count().checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("__id"), F.col("__row").alias("__kept"), "count")
    nodes = prints.groupBy("bits").agg(F.min(first).alias("first"))
    links = fingerprint_links(nodes.select(F.col("bits").alias("node"), "bits"), radius)
    roots = connected_components(links, "a", "b")
    groups = nodes.join(roots, F.col("bits") == F.col("node"), "left").groupBy(F.coalesce("component", "bits"))
    kept = groups.agg(F.min("first").alias("first")).select("first.*").checkpoint()

    kept_id, kept_row = unused_name(keyed, "kept_id"), unused_name(keyed, "kept_row")
    same = (F.col(row) == F.col(kept_row)) & F.col(id_col).cast("long").eqNullSafe(F.col(kept_id))
    chosen = (kept.where(c).select(F.col("__id").alias(kept_id), F.col("__kept").alias(kept_row)) for c in ("count = 1", "count > 1"))
    single, equal = (keyed.join(some, same, "left_semi").select(*docs.columns) for some in chosen)
    # Equal rows are rare: without any, the texts are read only once.
    return single if kept.where("count > 1").isEmpty() else single.unionByName(equal.distinct())
