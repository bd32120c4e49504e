"""Reports that hold orders and payments against each other: wrong amounts and payments without an order."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import tables
from orderlens.functions.money import ORDER_TOTAL_SQL, order_total, round_to_cents


def order_payment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order costs, what its approved payments brought in, and the difference: below 0 if paid short.

    Repeated order rows merge; versions of an order with different totals stay
    apart, each with all payments.  NULL amounts add nothing.  The difference is
    NULL for an order without a total.
    """
    orders = tables.order_records(spark, tables_dir).where("order_id is not null")
    orders = orders.select("order_id", order_total().alias("total_amount")).distinct()
    # Payments are summed before the join, so an order with very many attempts joins as one row.
    paid = tables.payment_records(spark, tables_dir).where("approved and order_id is not null").groupBy("order_id").agg(
        F.count("*").alias("approved_payments"),
        round_to_cents(F.sum(round_to_cents(F.col("amount").cast("double")))).alias("paid_amount"),
    )
    balance = orders.join(paid, "order_id", "left").fillna({"approved_payments": 0})
    # Not fillna, which would turn NaN into 0 too.
    balance = balance.withColumn("paid_amount", F.coalesce("paid_amount", F.lit(0.0)))
    difference = round_to_cents(F.col("paid_amount") - F.col("total_amount"))
    return balance.select("order_id", "total_amount", "approved_payments", "paid_amount", difference.alias("difference"))


ORDER_PAYMENT_BALANCE_SQL = f"""
WITH costs AS (
  SELECT DISTINCT order_id, {ORDER_TOTAL_SQL.format(price="unit_price", qty="quantity")} AS total_amount
  FROM order_records WHERE order_id IS NOT NULL
), rounded AS (
  SELECT order_id, {ORDER_TOTAL_SQL.format(price="amount", qty="1")} AS amount FROM payment_records WHERE approved
), paid AS (
  SELECT order_id, count(*) AS approved_payments, sum(amount) AS amount FROM rounded GROUP BY order_id
), balance AS (
  SELECT order_id, total_amount, coalesce(approved_payments, 0) AS approved_payments,
    {ORDER_TOTAL_SQL.format(price="coalesce(amount, 0)", qty="1")} AS paid_amount
  FROM costs LEFT JOIN paid USING (order_id)
)
SELECT *, {ORDER_TOTAL_SQL.format(price="(paid_amount - total_amount)", qty="1")} AS difference FROM balance
"""


def _plain_key(order_id: str) -> Column:
    """An order id without spaces at its ends and with A-Z in lower case."""
    return F.translate(F.trim(order_id), ascii_uppercase, ascii_lowercase)


def unmatched_payment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids of payments that no order has, with their attempts and the order that was probably meant.

    ``likely_order_id`` is the order id that differs only in case or in spaces at
    its ends, the first in byte order if there are several.  Payments without an
    order id form one row.
    """
    orders = tables.order_records(spark, tables_dir).select("order_id").where("order_id is not null")
    keys = tables.payment_records(spark, tables_dir).groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("approved") & ~F.col("fraud_check.is_fraud")).alias("declined_legitimate_attempts"),
    )
    unmatched = keys.join(orders, "order_id", "left_anti").withColumn("plain", _plain_key("order_id"))
    likely = orders.groupBy(_plain_key("order_id").alias("plain")).agg(F.min("order_id").alias("likely_order_id"))
    return unmatched.join(likely, "plain", "left").drop("plain")


_PLAIN_KEY_SQL = f"translate(trim(order_id, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"

UNMATCHED_PAYMENT_KEYS_SQL = f"""
WITH likely AS (
  SELECT {_PLAIN_KEY_SQL} AS plain, min(order_id) AS likely_order_id FROM order_records WHERE order_id IS NOT NULL GROUP BY 1
), keys AS (
  SELECT order_id, {_PLAIN_KEY_SQL} AS plain, count(*) AS attempts,
    count(*) FILTER (NOT approved AND NOT fraud_check.is_fraud) AS declined_legitimate_attempts
  FROM payment_records p WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = p.order_id)
  GROUP BY order_id
)
SELECT order_id, attempts, declined_legitimate_attempts, likely_order_id FROM keys LEFT JOIN likely USING (plain)
"""
