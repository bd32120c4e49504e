"""Mixing text sources to target weights, by exact word budgets.

Every source gets a share of the mixture in proportion to its weight.  Its
documents are put in a random but repeatable order, and the source is read in
that order, again and again if need be, until its budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of the random keys.  Documents of one source are ordered and summed
# within each range, and ranges are joined up by their totals, so that a source
# holding most of the documents is spread over 2 ** KEY_BITS groups.
KEY_BITS = 12
SEED = 17


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in code point order with null last, the weights in turn; adds ``weight``."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (position % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, most_epochs: float = 3.0) -> DataFrame:
    """Share the total size of all sources among them by weight; adds ``target``.

    ``sources`` holds one row per source with ``source_size`` and ``weight``.
    No target exceeds ``most_epochs`` times its source's size; what a capped
    source leaves is shared again among the others, until none is above.

    Sources are taken by rising ``size / weight``: those capped are then the
    first ones, and one pass of running sums finds how many.  The windows order
    rows per source, not documents.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(upto), F.lit(0.0))
    shared = sources.withColumn("level", left / F.sum("weight").over(rest)).withColumn("cap", cap)
    shared = shared.withColumn("position", F.row_number().over(order))
    # The first source whose share at its own level fits under its cap sets the level of all after it.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("position", "level"))).over(everything)
    target = F.coalesce(F.least("cap", level["level"] * F.col("weight")), "cap")
    return shared.withColumn("target", target).drop("level", "cap", "position")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most_epochs: float = 3.0,
    with_rows: bool = False,
) -> DataFrame:
    """Decide how many words of each document a mixture by source weights takes.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the mixture wants of the source) and
    ``taken``.  A source is read in a hash-random order: whole epochs count
    ``size`` each time, and the last one stops exactly at the budget, within a
    document if it must, so the words taken add up to the target rounded to a
    whole number.  Documents without words take part with 0; a null source is a
    source of its own.  Repeated ids are ordered by size, so reruns agree.

    ``with_rows`` adds each document's whole row as the struct ``row``, which
    stays with its own decision even where ids are repeated or null.
    """
    row = [F.struct(*docs.columns).alias("row")] if with_rows else []
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), *row
    ).withColumn("key", F.xxhash64(F.lit(SEED), "doc_id"))
    # Equal ranges of the keys' unsigned top bits hold about equally many documents.
    sized = sized.withColumn("range", F.shiftrightunsigned("key", 64 - KEY_BITS))
    if not with_rows:  # whole rows are read again rather than stored once more
        sized = sized.checkpoint()

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    by_source = Window.partitionBy("source")
    before = F.sum("range_size").over(by_source.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("range_size")
    ranges = ranges.withColumn("words_before", before)
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sources = source_targets(cycled_weights(sources, weights), most_epochs)
    ranges = ranges.join(sources, ranges["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    order = ["key", "doc_id", "size", *([F.xxhash64("row")] if with_rows else [])]
    here = Window.partitionBy("source", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("in_range", F.sum("size").over(here) - F.col("size"))
    same = placed["source"].eqNullSafe(ranges["source"]) & (placed["range"] == ranges["range"])
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("words_before") - F.col("in_range")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.join(ranges, same).select(
        "doc_id", placed["source"], "size", "source_size", "target", taken.cast("long").alias("taken"), *(["row"] if with_rows else [])
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Write out a mixture: each document as often as its taken words fill it, rounded to whole copies.

    ``mixed`` comes from ``mix_sources`` with rows; the result has the columns of
    its documents.  They stay whole: the one at which a source's budget ends is
    taken if at least half of it fits.
    """
    copies = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    kept = mixed.select("row", copies.alias("copies")).where("copies > 0")
    return kept.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
