"""Aggregates over a report.

All of them aggregate partially in each task before any shuffle, so a hot
order or a hot state collapses to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import utc_month


def report_row_count(report: DataFrame) -> DataFrame:
    """One row: ``report_rows``, the number of rows, repeats counted (0 if empty)."""
    return report.agg(F.count(F.lit(1)).alias("report_rows"))


def report_summary(report: DataFrame) -> DataFrame:
    """One row: size of the report and how many rows lack state, method or total.

    ``distinct_orders`` is exact.  A NaN total is a value, not a gap.
    """
    return report.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.count(F.when(F.col("state").isNull(), 1)).alias("null_state_rows"),
        F.count(F.when(F.col("payment_method").isNull(), 1)).alias("null_method_rows"),
        F.count(F.when(F.col("total_amount").isNull(), 1)).alias("null_total_rows"),
    )


def distinct_orders_by_state(report: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per state: exact row count and an estimate of the distinct order ids.

    The estimate is an Apache DataSketches HLL sketch (``hll_sketch_agg``)
    with ``2**lg_config_k`` buckets: each task keeps one sketch per state and
    only sketches are shuffled, never the (state, order id) pairs.  Small
    groups stay in the sketch's list and set modes, which are exact in
    practice; large ones switch to HLL mode, whose relative standard error at
    the default of 14 is about 0.8%, so an estimate falls outside 5% of the
    exact count with negligible probability.  It takes hashes of the ids, since
    sketches leave out empty text.  (Spark's ``approx_count_distinct``
    has no exact small-count mode: one register collision in a group of a few
    dozen orders already costs several percent.)  A NULL state is a group of
    its own.
    """
    return report.groupBy("state").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("order_id"), lg_config_k)).cast("double").alias("distinct_orders"),
    )


def retry_storms(payments: DataFrame, min_attempts: int = 10) -> DataFrame:
    """Orders with at least ``min_attempts`` payment attempts, with how those attempts ended.

    One row per such order id: ``attempts``, ``approved``, ``declined``,
    ``declined_legitimate`` (declined although judged legitimate),
    ``unknown_status`` and ``share_of_attempts`` (of all attempts with an
    order id).  Counting aggregates partially in every task, so a storm's own
    order never gathers its attempts in one task.  The total number of
    attempts is counted first (one small job) and enters as a literal.
    """
    keyed = payments.where(F.col("order_id").isNotNull())
    total = keyed.count()
    per_order = keyed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("approved"), 1)).alias("approved"),
        F.count(F.when(~F.col("approved"), 1)).alias("declined"),
        F.count(F.when(~F.col("approved") & ~F.col("fraud_check.is_fraud"), 1)).alias("declined_legitimate"),
        F.count(F.when(F.col("approved").isNull(), 1)).alias("unknown_status"),
    )
    return per_order.where(F.col("attempts") >= min_attempts).withColumn(
        "share_of_attempts", F.col("attempts") / F.lit(float(max(total, 1)))
    )


def declined_legitimate_rate(pairs: DataFrame) -> DataFrame:
    """Per order month (UTC) and payment method: how often assessed attempts were declined although legitimate.

    ``pairs`` are attempts, one row each, with their order's ``created_at``, ``payment_method``,
    ``approved`` and ``fraud_check``.  An attempt is assessed when both its
    status and its fraud verdict are known.  Output: ``order_month`` (first
    day of the month), ``payment_method``, ``assessed_attempts``,
    ``declined_legitimate`` and their ratio ``rate`` (NULL when nothing was
    assessed).  Counts aggregate partially in every task.
    """
    assessed = F.col("approved").isNotNull() & F.col("fraud_check.is_fraud").isNotNull()
    declined_legit = ~F.col("approved") & ~F.col("fraud_check.is_fraud")
    return (
        pairs.where(F.col("created_at").isNotNull())
        .groupBy(utc_month("created_at").alias("order_month"), "payment_method")
        .agg(
            F.count(F.when(assessed, 1)).alias("assessed_attempts"),
            F.count(F.when(assessed & declined_legit, 1)).alias("declined_legitimate"),
        )
        .withColumn(
            "rate",
            F.when(F.col("assessed_attempts") > 0, F.col("declined_legitimate") / F.col("assessed_attempts")),
        )
    )
