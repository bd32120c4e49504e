"""How much the vocabulary of each source differs from that of the others in its language.

Term counts form a matrix with a row per source and a column per term.  Comparing
all sources of a language would need all of it in one place, so the work is cut
like a cube: a task owns one block of sources, another block of sources and one
block of terms.  It gets only those slices of the matrix, copied to each cell
that needs them, and sums up the differences over its terms.  Adding the cells
along the term axis gives the divergence of each pair of sources.

All values are whole numbers, so results don't depend on how the work is cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import find_words, text_slices

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Probabilities are counted in billionths.
SCALE = 1_000_000_000
SOURCE_BLOCK = 64
TERM_BLOCK = 8192


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each source of a language, and in how many documents.

    Terms are runs of letters, of which all characters beyond ASCII are some, with
    A-Z in lower case.  Texts are counted in slices of a few megabytes; Spark adds
    up the slices of a task before it sends anything, so a frequent term costs one
    row per task and source.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            groups, group = np.unique(rows["group"].to_numpy(), return_inverse=True)
            found = find_words(rows["text"], lower=True, letters_only=True)
            n_words = np.diff(found.bounds)
            _, first, term = np.unique(found.hashes(), return_index=True, return_inverse=True)
            # One key for each term of a document, then one for each term of a source.
            text = np.repeat(np.arange(rows.num_rows), n_words)
            in_text, times = np.unique(text * len(first) + term, return_counts=True)
            key = group[in_text // max(len(first), 1)] * len(first) + in_text % max(len(first), 1)
            keys, place, documents = np.unique(key, return_inverse=True, return_counts=True)
            count = np.bincount(place, times, len(keys)).astype(np.int64)
            names = pa.array(found.pick(first), pa.string())
            yield pa.record_batch(
                {
                    "group": groups[keys // max(len(first), 1)],
                    "term": names.take(pa.array(keys % max(len(first), 1))),
                    "count": count,
                    "documents": documents.astype(np.int64),
                }
            )

    found = docs.select("group", "text").mapInArrow(run, "group long, term string, count long, documents long")
    return found.groupBy("group", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term, in billionths rounded down, plus one."""
    wide = "decimal(38,0)"
    exact = F.call_function("div", ((count + 2).cast(wide) * SCALE).cast(wide), (total + 2 * terms).cast(wide))
    return (1 + exact).cast("long")


def difference(p: Column, q: Column) -> Column:
    """(p - q)^2 / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Counts of the terms that at least so many documents of their language hold.

    One row per ``group`` and ``term`` with its ``count`` there, its ``total`` in
    the language, and ``is_first`` on one row of each term of a language.
    """
    of_term = Window.partitionBy("lang", "term")
    languages = docs.select("group", "lang").distinct()
    return (
        count_terms(docs)
        .join(languages, "group")
        .withColumn("in_documents", F.sum("documents").over(of_term))
        .where(F.col("in_documents") >= least_documents)
        .withColumn("total", F.sum("count").over(of_term))
        .withColumn("is_first", F.col("group") == F.min("group").over(of_term))
        .select("lang", "group", "term", "count", "total", "is_first")
    )


def _compare(cell: pa.Table) -> pa.Table:
    """Differences of all pairs of sources of a cell, summed over its terms.

    A row without a term gives the probability of the terms that a source lacks.
    ``absent`` is what such a term adds to a pair, ``value`` what the terms of
    this cell add beyond that.
    """
    sources = cell["source"].combine_chunks().dictionary_encode()
    terms = cell["term"].combine_chunks().dictionary_encode()
    source, p = sources.indices.to_numpy(), cell["p"].to_numpy()
    lacks = terms.indices.is_null().to_numpy(zero_copy_only=False)
    base, block = np.zeros((2, len(sources.dictionary)), np.int64)
    base[source[lacks]], block[source[lacks]] = p[lacks], cell["block"].to_numpy()[lacks]
    matrix = np.repeat(base[:, None], len(terms.dictionary) + 1, axis=1)  # the last column stands for any other term
    matrix[source[~lacks], terms.indices.drop_null().to_numpy()] = p[~lacks]

    own, other = cell["own"][0].as_py(), cell["other"][0].as_py()
    rights = np.flatnonzero(block == other)
    pairs = [np.zeros((4, 0), np.int64)]
    for left in np.flatnonzero(block == own):
        right = rights[rights > left] if own == other else rights
        apart, both = matrix[right] - matrix[left], matrix[right] + matrix[left]
        each = apart * apart // np.maximum(both, 1)
        pairs.append(np.stack([np.full(len(right), left), right, (each - each[:, -1:]).sum(axis=1), each[:, -1]]))
    a, b, value, absent = np.concatenate(pairs, axis=1)
    names = sources.dictionary
    return pa.table(
        {
            "lang": pa.repeat(cell["lang"][0], 2 * len(a)),
            "source": names.take(pa.array(np.concatenate([a, b]))),
            "item": names.take(pa.array(np.concatenate([b, a]))),
            "value": np.tile(value, 2),
            "absent": np.tile(absent, 2),
        }
    )


def pair_divergences(terms: DataFrame, sources: DataFrame, source_block: int = SOURCE_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """Divergence ``value`` of each source from each other one (``item``) of its language, over all kept terms.

    ``terms`` has the probability ``p`` of each term that a source holds,
    ``sources`` that of the terms it lacks, with the language's number of sources
    and kept terms.
    """
    block = F.pmod(F.xxhash64("source"), F.ceil(F.col("n_sources") / source_block)).cast("int")
    term_blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / term_block)).cast("int")
    sources = sources.withColumn("block", block).withColumn("term_blocks", term_blocks)
    blocks = F.ceil(F.col("n_sources") / source_block).cast("int")
    shape = sources.select("group", "source", "block", blocks.alias("blocks"), "term_blocks")
    held = terms.select("lang", "group", "term", "p").join(shape, "group")
    held = held.withColumn("part", F.pmod(F.xxhash64("term"), "term_blocks").cast("int"))
    lacking = sources.withColumn("blocks", blocks).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    lacking = lacking.withColumn("term", F.lit(None).cast("string"))
    columns = ["lang", "source", "term", "p", "block", "blocks", "part"]
    slices = held.select(*columns).unionByName(lacking.select(*columns))
    slices = slices.withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    slices = slices.withColumn("own", F.least("block", "meets")).withColumn("other", F.greatest("block", "meets"))
    cells = slices.drop("blocks", "meets").groupBy("lang", "own", "other", "part")
    partial = cells.applyInArrow(_compare, "lang string, source string, item string, value long, absent long")
    summed = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.max("absent").alias("absent"))
    n_terms = sources.groupBy("lang").agg(F.max("n_terms").alias("n_terms"))
    return summed.join(n_terms, "lang").withColumn("value", F.col("value") + F.col("n_terms") * F.col("absent"))


def source_divergences(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    source_block: int = SOURCE_BLOCK,
    term_block: int = TERM_BLOCK,
) -> DataFrame:
    """Compare the term frequencies of all sources of each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has a row for each other source of the language with the divergence
    from it; part ``term`` has the ``top_terms`` terms that the source uses more
    than its language does.  A term counts if at least ``least_documents``
    documents of the language hold it.  Null texts, languages and sources are
    empty strings; a source without terms is compared all the same.  An
    empty table gives no rows.  Other columns are ignored.
    """
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    filled = filled.withColumn("group", F.xxhash64("lang", "source"))
    terms = kept_terms(filled, least_documents).checkpoint()

    of_lang = terms.groupBy("lang").agg(F.count_if("is_first").alias("n_terms"), F.sum("count").alias("lang_words"))
    of_group = terms.groupBy("group").agg(F.sum("count").alias("words"))
    groups = filled.select("lang", "source", "group").distinct()
    n_sources = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    sources = groups.join(n_sources, "lang").join(of_lang, "lang", "left").join(of_group, "group", "left")
    sources = sources.fillna(0, ["n_terms", "lang_words", "words"]).checkpoint()

    def shared(count: str | int, total: str) -> Column:
        count = F.col(count) if isinstance(count, str) else F.lit(count)
        return F.when(F.col("n_terms") > 0, share(count, F.col(total), F.col("n_terms"))).otherwise(0)

    sources = sources.withColumn("p", shared(0, "words"))
    terms = terms.join(sources.drop("lang", "p"), "group")
    terms = terms.withColumn("p", shared("count", "words")).withColumn("q", shared("total", "lang_words"))

    pairs = pair_divergences(terms.select("lang", "group", "term", "p"), sources, source_block, term_block)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    typical = terms.where("p > q").select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(*columns).unionByName(typical.select(*columns))
