"""Hot join keys: finding them and spreading them over many tasks.

A retry storm can put a large share of all payment attempts on one order id,
and an order stored many times can do the same on the order side.  A plain
shuffle join sends every row of a key to one task.  ``find_hot_keys`` finds
such keys from a sample of the key columns; ``salted_inner_join`` then splits
each hot key's rows over several salt values on its heavy side and copies
only that key's rows on the other side, so no task takes more than about
``max_rows_per_task`` rows of one key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts of the hot keys of each join side."""

    left: dict[str, int] = field(default_factory=dict)
    right: dict[str, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.left or self.right)


@contextmanager
def sized(rows: DataFrame) -> Iterator[DataFrame]:
    """The rows, stored while the block runs.

    Spark plans joins with stored rows by their own size, otherwise by that of the tables they come from.
    """
    rows = rows.checkpoint().persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def is_broadcast(side: DataFrame) -> bool:
    """Whether Spark takes a join side for so small that it sends it to every task instead of shuffling both."""
    size = side.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= side.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str | Column,
    max_rows_per_task: int = 1_000_000,
    fraction: float = 0.01,
    seed: int = 17,
    how: str = "inner",
) -> HotKeys:
    """Keys of either side with more rows than one join task should take.

    One Spark job: both sides are sampled (``fraction`` of the rows), the keys
    of these rows are counted per (side, key) with partial aggregation, and only
    keys whose estimated count exceeds half of ``max_rows_per_task`` come
    back: at most two per ``max_rows_per_task`` rows of input.  Each gets
    ``ceil(estimate / max_rows_per_task)`` salt buckets.  Keys that are not
    returned simply take the ordinary join path, so the estimate only steers
    balance, never the result.  A key hot on both sides is split on both.

    For the joins ``left_semi`` and ``left_anti`` only keys hot on the left
    count, and ``key`` may be an expression over the left rows.  Give ``right``
    as it is joined: if Spark broadcasts it, no key gathers in one task, and
    nothing is read here.
    """
    if how != "inner" and is_broadcast(right):
        return HotKeys()
    k = F.col(key) if isinstance(key, str) else key

    def sampled(side: DataFrame, name: str) -> DataFrame:
        return side.sample(fraction=fraction, seed=seed).select(F.lit(name).alias("_side"), k.alias("_k"))

    tagged = sampled(left, "left")
    if how == "inner":
        tagged = tagged.unionByName(sampled(right, "right"))
    threshold = max(1, int(max_rows_per_task * fraction / 2))
    counted = (
        tagged.where("_k is not null")
        .groupBy("_side", "_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .collect()
    )
    sides: dict[str, dict[str, int]] = {"left": {}, "right": {}}
    for row in counted:
        buckets = math.ceil(row["_n"] / fraction / max_rows_per_task)
        if buckets > 1:
            sides[row["_side"]][row["_k"]] = buckets
    return HotKeys(left=sides["left"], right=sides["right"])


def _salts(is_left: bool, row_id: Column) -> Column:
    # The salts of a key form a grid with a row per left bucket and a column per
    # right one.  A left row falls in one grid row, by its row id, and is copied
    # to each column; a right row the other way round.  Other keys have one cell.
    rows, columns = (F.coalesce(F.col(c), F.lit(1)) for c in ("_b_left", "_b_right"))
    own, other = (rows, columns) if is_left else (columns, rows)
    mine = F.pmod(row_id, own.cast("bigint")).cast("int")
    cell = (lambda i: mine * columns + i) if is_left else (lambda i: i * columns + mine)
    return F.transform(F.sequence(F.lit(0), other - 1), cell)


def _bucket_table(spark, key_type, hot: HotKeys) -> DataFrame:
    rows = [(k, hot.left.get(k, 1), hot.right.get(k, 1)) for k in {**hot.left, **hot.right}]
    schema = StructType(
        [
            StructField("_hot_key", key_type),
            StructField("_b_left", IntegerType()),
            StructField("_b_right", IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: HotKeys,
    how: str = "inner",
    left_row_id: str | None = None,
    right_row_id: str | None = None,
) -> DataFrame:
    """Equi-join on ``key`` with the hot keys spread over salt buckets.

    Gives the same rows as ``left.join(right, key, how)``.  ``how`` is
    ``inner``, ``left_semi`` or ``left_anti``; for the last two only keys hot
    on the left are salted (copying left rows would repeat them), and the
    right rows of those keys are copied to every bucket.  Row ids (a column
    differing between rows, such as ``monotonically_increasing_id()`` taken at
    the scan) choose the salt of rows on a key's heavy side; they are added
    here when not given.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    if how != "inner":
        hot = HotKeys(left=hot.left, right={})
    if not hot:
        return left.join(right, key, how)
    lid = F.col(left_row_id) if left_row_id else F.monotonically_increasing_id()
    rid = F.col(right_row_id) if right_row_id else F.monotonically_increasing_id()
    # Bucket counts come from the short table of hot keys, joined by broadcast:
    # one hash probe per row, no shuffle.
    buckets = F.broadcast(_bucket_table(left.sparkSession, left.schema[key].dataType, hot))

    def salted(df: DataFrame, is_left: bool, row_id: Column) -> DataFrame:
        tagged = df.join(buckets, F.col(key) == F.col("_hot_key"), "left")
        return tagged.withColumn(_SALT, F.explode(_salts(is_left, row_id))).drop(
            "_hot_key", "_b_left", "_b_right"
        )

    l_salted = salted(left.withColumn("_row", lid), True, F.col("_row")).drop("_row")
    r_salted = salted(right.withColumn("_row", rid), False, F.col("_row")).drop("_row")
    return l_salted.join(r_salted, [key, _SALT], how).drop(_SALT)


def salted_inner_join(
    left: DataFrame, right: DataFrame, key: str, hot: HotKeys, left_row_id: str | None = None, right_row_id: str | None = None
) -> DataFrame:
    """Inner ``salted_join``: the same rows as ``left.join(right, key)``."""
    return salted_join(left, right, key, hot, "inner", left_row_id, right_row_id)
