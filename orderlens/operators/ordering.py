"""Report ordering, global row numbering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def _sort_columns(keys: Sequence[str | Column]) -> list[Column]:
    # Ascending with NULLs first is Spark's default; strings compare by UTF-8
    # bytes and NaN sorts after every number.
    return [k.asc_nulls_first() if isinstance(k, Column) else F.col(k).asc_nulls_first() for k in keys]


def sort_report(df: DataFrame, keys: Sequence[str], spread: str | None = None) -> DataFrame:
    """Global sort on ``keys``.

    A global sort range-partitions its input.  Rows whose keys are all equal
    cannot be split by a range boundary, so a hot order (one order id with a
    large share of all payment attempts) would land in a single sort task.
    ``spread`` names a column that differs between such rows; it is used as a
    last sort key, which lets the range partitioner cut through the group, and
    is dropped afterwards.  Rows tied on all ``keys`` are identical in the
    output, so the extra key does not change the result.
    """
    cols = _sort_columns(list(keys) + ([spread] if spread else []))
    out = df.orderBy(*cols)
    return out.drop(spread) if spread else out


def number_in_order(
    df: DataFrame, keys: Sequence[str], position: str = "position", spread: str | None = None
) -> DataFrame:
    """Sort ``df`` by ``keys`` and number the rows 1..n in that order.

    A window ``row_number()`` without a partition key would pull every row
    into one task.  Instead the sorted rows are tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, index
    within the partition in the low bits) and checkpointed, so that the
    partitioning is fixed; per-partition row counts (one row per partition)
    are turned into starting offsets and joined back by broadcast.  The
    session needs a checkpoint directory (``spark.checkpoint.dir``).
    """
    sorted_df = sort_report(df, keys, spread=spread)
    tagged = sorted_df.withColumn("_row_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_tag"), _INDEX_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sorted data: bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    low_bits = F.col("_row_tag").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    cols = [c for c in sorted_df.columns]
    return numbered.select((F.col("_offset") + low_bits + 1).alias(position), *cols)


def top_in_order(
    df: DataFrame, keys: Sequence[str], n: int = 20, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows in ``keys`` order, numbered 1..n.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps its best ``n``
    rows, one task merges them), so at most ``n`` rows per task move; the
    numbering window then runs over those ``n`` rows only.
    """
    cols = _sort_columns(keys)
    top = df.orderBy(*cols).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*cols)).cast("bigint").alias(position), *df.columns)
