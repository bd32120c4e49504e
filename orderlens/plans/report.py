"""The payment outcome report and its variants.

The report pairs the orders of one calendar year with their payment attempts
of one status and one fraud verdict.  Its flagship setting -- declined
attempts that the fraud check judged legitimate -- finds customers who were
turned away although nothing was wrong with their payment.

Plan shape: both filters reach the Parquet scans (a half-open instant range on
``created_at``; ``approved`` and the nested ``fraud_check.is_fraud``), only the
needed columns are read, the join shuffles both sides on ``order_id`` (or
broadcasts a side whose measured size is small; hot order ids given as
``hot_keys`` are salted over several tasks) and the global sort runs last, on
the joined five columns plus a per-attempt tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.timestamps import utc_year
from orderlens.operators.filters import orders_in_year, payments_by_outcome
from orderlens.operators.joins import orders_join_payments
from orderlens.operators.ordering import number_in_order, sort_report
from orderlens.operators.skew import HotKeys, find_hot_keys, salted_inner_join
from orderlens.schemas import REPORT_COLUMNS, REPORT_SORT_KEYS

_SPREAD = "_payment_row"


def _report_orders(orders: DataFrame, year: int, time_zone: str) -> DataFrame:
    # NULL keys never join; dropping them here lets the scan skip them too.
    return orders_in_year(orders, year, time_zone).where(F.col("order_id").isNotNull()).select(
        "order_id", "state", "created_at", order_total().alias("total_amount")
    )


def _report_payments(payments: DataFrame, approved: bool, is_fraud: bool, spread: bool) -> DataFrame:
    p = payments_by_outcome(payments, approved, is_fraud).where(F.col("order_id").isNotNull())
    p = p.select("order_id", "payment_method")
    # A per-attempt number taken at the scan (stable under task retries) lets
    # the final sort split runs of identical rows, see ``sort_report``.
    return p.withColumn(_SPREAD, F.monotonically_increasing_id()) if spread else p


def _pairs(o: DataFrame, p: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    if hot_keys:
        return salted_inner_join(o, p, "order_id", hot_keys, right_row_id=_SPREAD)
    return orders_join_payments(o, p)


def report_hot_keys(
    orders: DataFrame,
    payments: DataFrame,
    year: int | None = 2025,
    approved: bool = False,
    is_fraud: bool = False,
    time_zone: str = "UTC",
    **detect,
) -> HotKeys:
    """Order ids that would overload a join task among the rows a report joins.

    Runs one small Spark job over a sample of the key columns of the filtered
    inputs (all years when ``year`` is None); pass the result as ``hot_keys``.
    ``detect`` goes to ``operators.skew.find_hot_keys``.
    """
    o = orders if year is None else orders_in_year(orders, year, time_zone)
    p = payments_by_outcome(payments, approved, is_fraud)
    return find_hot_keys(o.select("order_id"), p.select("order_id"), "order_id", **detect)


def payment_outcome_report(
    orders: DataFrame,
    payments: DataFrame,
    year: int = 2025,
    approved: bool = False,
    is_fraud: bool = False,
    time_zone: str = "UTC",
    ordered: bool = True,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Orders of ``year`` paired with each payment of the given status and verdict.

    One row per pair of a qualifying order row and a qualifying payment row
    with the same ``order_id``; repeated rows multiply, so identical rows occur
    and summing ``total_amount`` would count an order once per attempt.
    Columns: order_id, state, payment_method, total_amount, created_at.

    With ``ordered`` the rows are sorted by state, payment method and creation
    time, then order id and total, ascending with NULLs first and text in byte
    order.  ``time_zone`` decides which instants belong to ``year``.

    ``hot_keys`` (from ``report_hot_keys``) spreads hot order ids over several
    join tasks; without it Spark's adaptive skew-join handling applies.
    """
    o = _report_orders(orders, year, time_zone)
    p = _report_payments(payments, approved, is_fraud, spread=ordered or bool(hot_keys))
    joined = _pairs(o, p, hot_keys)
    if not ordered:
        return joined.select(*REPORT_COLUMNS)
    return sort_report(joined.select(*REPORT_COLUMNS, _SPREAD), REPORT_SORT_KEYS, spread=_SPREAD)


def numbered_report(
    orders: DataFrame,
    payments: DataFrame,
    year: int = 2025,
    approved: bool = False,
    is_fraud: bool = False,
    time_zone: str = "UTC",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """The report in its full order with ``position`` 1..n (see ``operators.ordering.number_in_order``).

    The per-attempt tie-breaker rides along into the numbering sort, so runs
    of identical rows of a hot order are split over several sort tasks.
    Needs the session's checkpoint folder.
    """
    o = _report_orders(orders, year, time_zone)
    p = _report_payments(payments, approved, is_fraud, spread=True)
    rows = _pairs(o, p, hot_keys).select(*REPORT_COLUMNS, _SPREAD)
    return number_in_order(rows, REPORT_SORT_KEYS, spread=_SPREAD)


def declined_legitimate_report(
    orders: DataFrame,
    payments: DataFrame,
    year: int = 2025,
    time_zone: str = "UTC",
    ordered: bool = True,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Orders of ``year`` with each of their declined-but-legitimate attempts."""
    return payment_outcome_report(
        orders,
        payments,
        year=year,
        approved=False,
        is_fraud=False,
        time_zone=time_zone,
        ordered=ordered,
        hot_keys=hot_keys,
    )


def balanced_declined_legitimate_report(
    orders: DataFrame, payments: DataFrame, year: int = 2025, time_zone: str = "UTC", ordered: bool = True
) -> DataFrame:
    """``declined_legitimate_report`` with hot order ids found first and spread (runs small jobs)."""
    hot = report_hot_keys(orders, payments, year=year, time_zone=time_zone)
    return declined_legitimate_report(orders, payments, year=year, time_zone=time_zone, ordered=ordered, hot_keys=hot)


def declined_legitimate_report_by_year(
    orders: DataFrame, payments: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """The declined-but-legitimate report for every calendar year at once.

    ``report_year`` is the UTC year of ``created_at``; orders without a
    creation time are left out.  One join serves all years, instead of one job
    per year.  Unordered: write it with ``sources.files.write_report_by_year``.
    """
    o = orders.where(F.col("created_at").isNotNull() & F.col("order_id").isNotNull()).select(
        utc_year("created_at").alias("report_year"),
        "order_id",
        "state",
        "created_at",
        order_total().alias("total_amount"),
    )
    p = _report_payments(payments, approved=False, is_fraud=False, spread=bool(hot_keys))
    return _pairs(o, p, hot_keys).select("report_year", *REPORT_COLUMNS)
