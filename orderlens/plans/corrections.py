"""Which rows of published reports change once newly arrived files are merged into the stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import tables
from orderlens.functions.money import order_total
from orderlens.functions.timestamps import utc_year
from orderlens.operators.filters import payments_by_outcome
from orderlens.plans.feeds import latest_feed_orders, parse_order_lines, parse_payment_lines, replace_orders
from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS


def _count_both(before: DataFrame, after: DataFrame, keys: list[str | Column], name: str) -> DataFrame:
    """How often each distinct combination of the keys occurs in either table."""
    rows = before.withColumn("_old", F.lit(1)).unionByName(after.withColumn("_old", F.lit(0)))
    return rows.groupBy(*keys).agg(F.sum("_old").alias(f"{name}_before"), F.sum(1 - F.col("_old")).alias(f"{name}_after"))


def report_corrections(
    orders: DataFrame,
    payments: DataFrame,
    new_orders: DataFrame,
    new_payments: DataFrame,
    approved: bool = False,
    is_fraud: bool = False,
) -> DataFrame:
    """Rows that the payment outcome reports of all years gain or lose when the stores change.

    One row per distinct report row that occurs a different number of times
    before and after, with both numbers; an order whose total was corrected gives
    a row that goes and one that comes.  Unchanged stores give no rows.

    A report row occurs once per pair of an order row and a payment, so equal
    rows are counted on each side first and the counts multiplied: an order with
    very many attempts joins as a few rows.
    """
    placed = "order_id is not null and created_at is not null"
    keys = [utc_year("created_at").alias("report_year"), "order_id", "state", order_total().alias("total_amount"), "created_at"]
    o = _count_both(*(x.where(placed).select(*ORDER_COLUMNS) for x in (orders, new_orders)), keys, "orders")
    paid = (payments_by_outcome(x, approved, is_fraud).select("order_id", "payment_method") for x in (payments, new_payments))
    p = _count_both(*paid, ["order_id", "payment_method"], "payments")
    return (
        o.join(p, "order_id")
        .withColumn("rows_before", F.col("orders_before") * F.col("payments_before"))
        .withColumn("rows_after", F.col("orders_after") * F.col("payments_after"))
        .where("rows_before != rows_after")
        .select("report_year", "order_id", "state", "payment_method", "total_amount", "created_at", "rows_before", "rows_after")
    )


def corrections_after_arrival(
    orders: DataFrame, payments: DataFrame, arrived: DataFrame, paid: DataFrame, approved: bool = False, is_fraud: bool = False
) -> DataFrame:
    """``report_corrections`` for newly arrived order rows (with their place in the feed) and payments.

    Only orders that the feed names can change, so the stored rows of all others
    are dropped before anything is compared.  The feed is parsed once, into the
    session's checkpoint folder.
    """
    latest = latest_feed_orders(arrived).checkpoint()
    paid = payments_by_outcome(paid, approved, is_fraud).where("order_id is not null").select(*PAYMENT_COLUMNS).checkpoint()
    touched = latest.select("order_id").union(paid.select("order_id")).distinct().checkpoint()
    orders, payments = (x.join(touched, "order_id", "left_semi") for x in (orders, payments_by_outcome(payments, approved, is_fraud)))
    payments = payments.select(*PAYMENT_COLUMNS)
    return report_corrections(orders, payments, replace_orders(orders, latest), payments.unionByName(paid), approved, is_fraud)


def report_corrections_after_feed(
    spark: SparkSession, tables_dir: str, approved: bool = False, is_fraud: bool = False
) -> DataFrame:
    """Corrections to the reports of all years that the newly arrived order and payment files bring."""
    orders, payments = tables.order_records(spark, tables_dir), tables.payment_records(spark, tables_dir)
    arrived = parse_order_lines(tables.order_feed_lines(spark, tables_dir))
    paid = parse_payment_lines(tables.payment_feed_lines(spark, tables_dir))
    return corrections_after_arrival(orders, payments, arrived, paid, approved, is_fraud)
