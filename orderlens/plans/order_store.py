"""The store of all orders: newly arrived order files are merged into it, and reports read it.

Orders lie in parts by a hash of their id (``orderlens.sources.parts``).  A merge
rewrites the parts that its orders belong to and leaves all other files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.skew import find_hot_keys
from orderlens.plans.feeds import latest_feed_orders, parse_order_lines, replace_orders
from orderlens.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderlens.sources.parts import PARTS, complete_merges, part_count, read_parts, touched_parts, write_parts


def create_order_store(orders: DataFrame, path: str, parts: int = PARTS) -> None:
    """Start an order store at a new path.

    ``parts`` stays as it is: choose it so that a part of the grown store has a
    few hundred megabytes.
    """
    write_parts(orders.select(*ORDER_COLUMNS), path, parts, 0)


def read_order_store(spark: SparkSession, path: str, order_ids: DataFrame | None = None) -> DataFrame:
    """All rows of an order store, or only the parts that hold the ids in the column ``order_id``."""
    parts = None if order_ids is None else touched_parts(order_ids, part_count(spark, path))
    return read_parts(spark, path, ORDER_SCHEMA, parts)


def merge_orders(spark: SparkSession, path: str, feed_rows: DataFrame) -> int:
    """Merge newly arrived orders into a store; return how many parts were rewritten.

    A feed order replaces every stored row with its order id; other stored rows,
    those without an order id too, stay with their repeats.  Merging the same
    feed again gives the same store.  The latest feed rows are written to the
    session's checkpoint folder, so the feed is read and parsed once.
    """
    latest = latest_feed_orders(feed_rows).checkpoint()
    parts = part_count(spark, path)
    touched = touched_parts(latest, parts)
    if touched:
        stored = read_parts(spark, path, ORDER_SCHEMA, touched)
        hot = find_hot_keys(stored.select("order_id"), latest.select("order_id"), "order_id", how="left_anti")
        write_parts(replace_orders(stored, latest, hot), path, parts, max(complete_merges(spark, path)) + 1)
    return len(touched)


def merge_order_lines(spark: SparkSession, path: str, lines: DataFrame, sep: str = ";") -> int:
    """``merge_orders`` with the feed given as raw order file lines."""
    return merge_orders(spark, path, parse_order_lines(lines, sep))
