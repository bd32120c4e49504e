"""The daily refresh: fold newly arrived files into the stores, then rebuild the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.feeds import append_payment_lines, read_payment_store
from orderlens.plans.order_store import merge_order_lines, read_order_store
from orderlens.plans.report import balanced_declined_legitimate_report
from orderlens.sources.files import write_report


def refresh_after_feed(
    spark: SparkSession,
    order_store_path: str,
    payment_store_path: str,
    order_lines: DataFrame,
    payment_lines: DataFrame,
    report_path: str,
    year: int = 2025,
    sep: str = ";",
) -> int:
    """Merge the day's order and payment files and rewrite the report; return its row count.

    * Orders: the feed's orders are merged into the store, where a re-sent order
      replaces its stored rows; only the parts that hold them are rewritten.
    * Payments: the feed's files not yet in the payment store are appended, each
      under its own file name, so a rerun adds nothing twice.
    * Report: the declined-but-legitimate report of ``year`` over both stores
      replaces ``report_path``.  Orders placed in ``year`` that arrive late are
      included.
    """
    merge_order_lines(spark, order_store_path, order_lines, sep)
    append_payment_lines(spark, payment_lines, payment_store_path)
    orders, payments = read_order_store(spark, order_store_path), read_payment_store(spark, payment_store_path)
    return write_report(balanced_declined_legitimate_report(orders, payments, year=year), report_path)
