"""Nearest vectors by inner product, with one-bit codes that tell which ones to compare exactly.

Every vector is turned by one random rotation and stored as the signs of its
coordinates, with two numbers that correct the inner products estimated from
them and bound their error (RaBitQ, Gao and Long, 2024).  The likeliest few
by these estimates are compared in full precision first; of the others, only
those whose bound reaches the best ones found.

Queries and vectors meet in blocks: each task holds one block of either, so
memory stays bounded, and only the nearest of each block are passed on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import key_groups

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 2_048
# Deviations of the estimate that its bound allows for; beyond it lies about one in a thousand.
DEVIATIONS = 3.0
# Vectors compared first for each one asked for, so that the best of them are hard to reach.
LIKELY = 8
SEED = 11


def is_usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int) -> np.ndarray:
    """The random rotation that all tasks share."""
    turned, triangle = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return (turned * np.sign(np.diag(triangle))).astype(np.float32)


class OneBitCodes:
    """Packed signs of rotated vectors, with a factor and an error bound for each."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        turned = (vectors / norms[:, None]).astype(np.float32) @ turn
        self.size = vectors.shape[1]
        self.bits = np.packbits(turned > 0, axis=1)
        # Inner product of each unit vector with the corner of the cube that its signs name.
        fit = np.minimum(np.abs(turned).sum(axis=1) / np.sqrt(self.size), 1)
        self.factor = norms / fit / np.sqrt(self.size)
        self.error = norms * np.sqrt(1 - fit**2) / fit * DEVIATIONS / np.sqrt(max(self.size - 1, 1)) + 1e-5 * norms

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with rotated queries, a row for each, and their error bounds."""
        signs = np.unpackbits(self.bits, axis=1, count=self.size).astype(np.float32) * 2 - 1
        return queries @ signs.T * self.factor, np.linalg.norm(queries, axis=1)[:, None] * self.error


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int):
    """The ``count`` nearest vectors of a block for each query, itself left out: query ids, vector ids and scores."""
    turn = rotation(vectors.shape[1])
    codes = OneBitCodes(vectors, turn)
    turned = queries.astype(np.float32) @ turn
    rest = max(len(ids) - LIKELY * (count + 1), 0)
    found = []
    for start in range(0, len(queries), 64):
        guess, error = codes.estimate(turned[start : start + 64])
        likely = np.argpartition(guess, rest, axis=1)[:, rest:]
        for i, (highest, first) in enumerate(zip(guess + error, likely), start):
            others = ids != query_ids[i]
            first = first[others[first]]
            reach = np.sort((vectors[first] * queries[i]).sum(axis=1))[-count:]
            near = highest >= reach[0] if len(reach) == count else np.ones(len(ids), bool)
            near[first] = True
            at = np.flatnonzero(near & others)
            scores = (vectors[at] * queries[i]).sum(axis=1)
            best = np.lexsort((ids[at], -scores))[:count]
            found.append((np.full(len(best), query_ids[i]), ids[at][best], scores[best]))
    return [np.concatenate(column) for column in zip(*found)]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Find the ``count`` vectors with the largest inner product for each query.

    Both tables have an integer id and an array of numbers; a vector is never
    its own neighbour.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do null ids.  Vectors are compared with those of their own length.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_usable(F.col("vector")))

    vectors, queries = usable(vectors), usable(queries)
    vector_blocks = vectors.count() // VECTOR_BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1

    def dealt(rows: DataFrame, is_query: bool) -> DataFrame:
        own, others = (query_blocks, vector_blocks) if is_query else (vector_blocks, query_blocks)
        own = F.pmod(F.xxhash64("id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        rows = rows.withColumn("other", other)
        cell = own * vector_blocks + F.col("other") if is_query else F.col("other") * vector_blocks + own
        return rows.select(F.xxhash64(F.size("vector"), cell).alias("cell"), F.lit(is_query).alias("is_query"), "id", "vector")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in key_groups(batches, "cell"):
            ids, asks = rows["id"].to_numpy(), rows["is_query"].to_numpy()
            values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            if asks.any() and not asks.all():
                query, near, score = nearest_in_block(values[asks], ids[asks], values[~asks], ids[~asks], count)
                yield pa.record_batch({"query_id": query, "vec_id": near, "score": score})

    met = dealt(vectors, False).unionByName(dealt(queries, True))
    met = met.repartition(query_blocks * vector_blocks, "cell").sortWithinPartitions("cell")
    near = met.mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
