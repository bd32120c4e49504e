"""How text filters overlap: what each one removes in every order in which they can be applied.

A document's failures are one bit per filter, so a corpus shrinks to a few mask
cells per part: how many documents fail exactly these filters.  A recursive
query then enumerates the orders.  It extends each prefix of filters by every
unused one and carries the bits applied so far along with each mask, so every
level yields what its step keeps and removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"

# What makes a text fail, over the columns that ``measure_texts`` adds.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * length(text)",
    "D": "text rlike '[#$%&*|]'",
    "E": "repeated",
}

_STEPS = """
WITH RECURSIVE steps(filter_order, step, letter, bit, applied, failed, kept, removed, redundant) AS (
    SELECT '', 0, '', 0, 0, failed, 0, 0, 0 FROM {masks}
  UNION ALL
    SELECT
        filter_order || next.letter, step + 1, next.letter, next.bit, applied | next.bit, failed,
        int(failed & (applied | next.bit) = 0),
        int(failed & next.bit != 0 AND failed & applied = 0),
        int(failed & next.bit != 0 AND failed & applied != 0)
    FROM (
        SELECT *, explode(filter(:filters, f -> applied & f.bit = 0)) AS next FROM steps
    )
)
SELECT * FROM steps WHERE step > 0
"""


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the number of words, distinct words and capitals A-Z of each whole ``text``."""
    filled = F.btrim("text", F.lit(SPACES))
    words = F.when(filled == "", F.array().cast("array<string>")).otherwise(F.split(filled, r"[ \t-\r]+"))
    return (
        docs.withColumn("words", words)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("n_distinct", F.size(F.array_distinct("words")).cast("long"))
        .withColumn("n_capitals", F.octet_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long"))
        .drop("words")
    )


def _bits(filters: dict[str, str]) -> Column:
    """The filters that a document fails, one bit each."""
    failed = [F.when(F.expr(fails), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    return sum(failed[1:], failed[0])


def text_failures(docs: DataFrame, filters: dict[str, str] | None = None) -> DataFrame:
    """The filters each document fails, as ``doc_id``, ``part`` (its source) and the bits ``failed``.

    ``filters`` maps a letter to the condition under which a text fails; by
    default those of ``TEXT_FILTERS``.  ``repeated`` means that a document with a
    smaller id has the same text.  A null text is empty, a null source an empty
    string; a null id counts as larger than any other, and none as smaller than
    itself.
    """
    filters = filters or TEXT_FILTERS
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    repeats = {letter: fails for letter, fails in filters.items() if fails == "repeated"}
    own = {letter: "false" if letter in repeats else fails for letter, fails in filters.items()}
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    rows = measure_texts(rows).select("doc_id", "part", digest.alias("digest"), _bits(own).alias("failed"))
    if not repeats:
        return rows.drop("digest")
    # Texts are read once.  Copies meet their text's first id in a partial
    # aggregate and join by id, so a text copied very often gathers nowhere.
    rows = rows.checkpoint()
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    repeated = sum(1 << i for i, letter in enumerate(filters) if letter in repeats)
    failed = F.col("failed") + F.when(F.col("first_digest").isNull(), repeated).otherwise(0)
    return rows.join(first, is_first, "left").select("doc_id", "part", failed.alias("failed"))


def mask_cells(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents, good and toxic ones for each part and combination of failed filters.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of several labels on one
    id the larger counts, and documents without one are neither good nor toxic.
    """
    known = labels.where("quality = 1 or toxic = 1").groupBy("doc_id")
    known = known.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failures.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def filter_interactions(cells: DataFrame, letters: str) -> DataFrame:
    """What each step removes, for every part and every order of the filters.

    ``cells`` comes from ``mask_cells``; letter i of ``letters`` stands for bit i.
    Returns one row per ``part``, ``filter_order`` and ``step`` (from 1), zeros
    included, with numbers of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter but gone before), ``unique_fails``
    (failing its filter only), ``good_lost`` and ``toxic_lost`` (removed and
    labelled so) and ``shapley``, the filter's removals summed over all orders.
    Without cells there are no rows.  The orders are enumerated once, whatever
    the number of parts; their number grows with the factorial of the filters'.
    """
    spark = cells.sparkSession
    filters = F.array(*(F.struct(F.lit(x).alias("letter"), F.lit(1 << i).alias("bit")) for i, x in enumerate(letters)))
    masks = spark.range(1 << len(letters)).select(F.col("id").cast("int").alias("failed"))
    steps = spark.sql(_STEPS, args={"filters": filters}, masks=masks)

    def total(documents: str, happens: str) -> Column:
        return F.sum(F.col(documents) * F.col(happens)).alias(happens if documents == "documents" else f"{documents}_lost")

    # A step's result depends on the filters up to it only, so each prefix is counted once.
    prefixes = cells.join(F.broadcast(steps), "failed").groupBy("part", F.col("filter_order").alias("prefix"), "letter").agg(
        *(total("documents", c) for c in ("kept", "removed", "redundant")),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("documents")).otherwise(0)).alias("unique_fails"),
        total("good", "removed"),
        total("toxic", "removed"),
    )
    orders = steps.where(F.col("step") == len(letters)).select("filter_order").distinct()
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    orders = orders.withColumn("prefix", F.expr("left(filter_order, step)"))
    of_filter = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return prefixes.join(F.broadcast(orders), "prefix").withColumn("shapley", of_filter).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
