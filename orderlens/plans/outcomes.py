"""What became of orders: paid, lost to a declined payment, or still open, and what that cost later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import tables
from orderlens.functions.money import ORDER_TOTAL_SQL, order_total
from orderlens.functions.timestamps import utc_month

DAY_MICROS = 86_400_000_000


def attempt_outcomes(payments: DataFrame) -> DataFrame:
    """Per order id, whether any attempt was approved, declined although legitimate, or declined at all.

    Partial aggregates reduce an order with very many attempts to one row per task.
    """
    return payments.where("order_id is not null").groupBy("order_id").agg(
        F.coalesce(F.bool_or("approved"), F.lit(False)).alias("paid"),
        F.coalesce(F.bool_or(~F.col("approved") & ~F.col("fraud_check.is_fraud")), F.lit(False)).alias("declined_legitimate"),
        F.coalesce(F.bool_or(~F.col("approved")), F.lit(False)).alias("declined"),
    )


def _outcome() -> Column:
    return F.when(F.col("paid"), "paid").when(F.col("declined_legitimate"), "lost_legitimate").when(F.col("declined"), "lost_other").otherwise("open")


def sales_outcome_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and their value per outcome, with a row for each month and state, each month, and all.

    An order counts once, with the smallest creation time, state and total of its
    rows.  Orders without a month or state form groups of their own.
    """
    total = order_total()
    orders = tables.order_records(spark, tables_dir).where("order_id is not null").groupBy("order_id").agg(
        F.min("created_at").alias("created_at"), F.min("state").alias("state"), F.min(F.when(~F.isnan(total), total)).alias("total_amount")
    )
    judged = orders.join(attempt_outcomes(tables.payment_records(spark, tables_dir)), "order_id", "left")
    judged = judged.select(_outcome().alias("outcome"), utc_month("created_at").alias("order_month"), "state", "total_amount")
    level = F.when(F.grouping("state") == 0, "state").when(F.grouping("order_month") == 0, "month").otherwise("all")
    summed = judged.rollup("outcome", "order_month", "state").agg(
        level.alias("level"), F.grouping("outcome").alias("every_outcome"), F.count("*").alias("orders"),
        F.coalesce(F.round(F.sum("total_amount"), 2), F.lit(0.0)).alias("order_value"),
    )
    return summed.where("every_outcome = 0").select("level", "order_month", "state", "outcome", "orders", "order_value")


_OUTCOMES_SQL = """
  SELECT order_id, coalesce(bool_or(approved), false) AS paid, coalesce(bool_or(NOT approved), false) AS declined,
    coalesce(bool_or(NOT approved AND NOT fraud_check.is_fraud), false) AS declined_legitimate
  FROM payment_records GROUP BY order_id
"""

SALES_OUTCOME_OVERVIEW_SQL = f"""
WITH attempts AS ({_OUTCOMES_SQL}), totals AS (
  SELECT *, {ORDER_TOTAL_SQL.format(price="unit_price", qty="quantity")} AS total_amount FROM order_records WHERE order_id IS NOT NULL
), judged AS (
  SELECT o.order_id, min(created_at) AS created_at, min(state) AS state, min(total_amount) FILTER (NOT isnan(total_amount)) AS total_amount,
    any_value(CASE WHEN paid THEN 'paid' WHEN declined_legitimate THEN 'lost_legitimate' WHEN declined THEN 'lost_other' ELSE 'open' END) AS outcome
  FROM totals o LEFT JOIN attempts p ON o.order_id = p.order_id GROUP BY o.order_id
), dated AS (SELECT *, date_trunc('month', created_at)::date AS order_month FROM judged)
SELECT CASE WHEN grouping(state) = 0 THEN 'state' WHEN grouping(order_month) = 0 THEN 'month' ELSE 'all' END AS level,
  order_month, state, outcome, count(*) AS orders, coalesce(round(sum(total_amount), 2), 0) AS order_value
FROM dated GROUP BY GROUPING SETS ((outcome, order_month, state), (outcome, order_month), (outcome))
"""


def buyer_return_after_decline(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """How often buyers ordered again within ``days`` of an order that was paid, or lost although legitimate.

    One row per month of the order and outcome.  Whatever became of the later
    order, it counts as a return.

    Time is cut into periods of ``days``.  A later order of the same period is
    near enough, and of the next period only the first one matters, so a buyer
    with very many orders is never gathered: two numbers per period tell.
    """
    span = days * DAY_MICROS
    placed = F.unix_micros("created_at")
    period = F.floor(placed / F.lit(float(span)))
    orders = tables.order_records(spark, tables_dir).where("order_id is not null and customer_id is not null and created_at is not null")
    orders = orders.groupBy("customer_id", "order_id").agg(F.min("created_at").alias("created_at"))
    periods = orders.groupBy("customer_id", period.alias("period")).agg(F.min(placed).alias("first"), F.max(placed).alias("last"))
    # Each period also tells the one before it when the next order came.
    none = F.lit(None)
    told = F.stack(F.lit(2), "period", "last", none, F.col("period") - 1, none, "first").alias("period", "last", "next_first")
    periods = periods.select("customer_id", told).groupBy("customer_id", "period").agg(F.max("last").alias("last"), F.min("next_first").alias("next_first"))

    # Other attempts give no outcome that is counted here.
    attempts = tables.payment_records(spark, tables_dir).where("approved or not fraud_check.is_fraud")
    attempts = attempt_outcomes(attempts).where("paid or declined_legitimate")
    outcome = F.when(F.col("paid"), "paid").otherwise("lost_legitimate")
    judged = orders.join(attempts, "order_id").select("customer_id", "created_at", period.alias("period"), outcome.alias("outcome"))
    judged = judged.join(periods, ["customer_id", "period"])
    returned = (placed < F.col("last")) | F.coalesce(F.col("next_first") <= placed + span, F.lit(False))
    counted = judged.groupBy(utc_month("created_at").alias("order_month"), "outcome").agg(
        F.count("*").alias("orders"), F.count_if(returned).alias("returned_orders")
    )
    return counted.withColumn("return_share", F.col("returned_orders") / F.col("orders"))


BUYER_RETURN_AFTER_DECLINE_SQL = f"""
WITH attempts AS ({_OUTCOMES_SQL}), placed AS (
  SELECT customer_id, order_id, min(created_at) AS placed_at FROM order_records
  WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), times AS (SELECT DISTINCT customer_id, placed_at FROM placed), following AS (
  SELECT customer_id, placed_at, lead(placed_at) OVER (PARTITION BY customer_id ORDER BY placed_at) AS next_at FROM times
)
SELECT date_trunc('month', placed_at)::date AS order_month, CASE WHEN paid THEN 'paid' ELSE 'lost_legitimate' END AS outcome,
  count(*) AS orders, count(*) FILTER (next_at <= placed_at + INTERVAL 2160 HOURS) AS returned_orders, returned_orders / orders AS return_share
FROM placed JOIN following USING (customer_id, placed_at) JOIN attempts USING (order_id) WHERE paid OR declined_legitimate GROUP BY 1, 2
"""
