"""Row filters on orders and payments.

All comparisons are SQL three-valued: a NULL status, a NULL verdict or a
missing fraud check is unknown, never false, so such rows never qualify.
Every predicate is a plain comparison on a column or a nested field, which
Spark pushes into Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import year_range_filter


def orders_in_year(orders: DataFrame, year: int = 2025, time_zone: str = "UTC") -> DataFrame:
    """Order rows whose ``created_at`` falls in ``year`` as seen in ``time_zone``."""
    return orders.where(year_range_filter("created_at", year, time_zone))


def payments_by_status(payments: DataFrame, approved: bool = False) -> DataFrame:
    """Payment attempts whose ``approved`` flag equals ``approved``."""
    return payments.where(F.col("approved") == F.lit(approved))


def payments_by_fraud_verdict(payments: DataFrame, is_fraud: bool = False) -> DataFrame:
    """Payment attempts whose ``fraud_check.is_fraud`` equals ``is_fraud``."""
    return payments.where(F.col("fraud_check.is_fraud") == F.lit(is_fraud))


def payments_by_outcome(
    payments: DataFrame, approved: bool = False, is_fraud: bool = False
) -> DataFrame:
    """Payment attempts with the given status and the given fraud verdict."""
    return payments.where(
        (F.col("approved") == F.lit(approved)) & (F.col("fraud_check.is_fraud") == F.lit(is_fraud))
    )


def declined_legitimate_payments(payments: DataFrame) -> DataFrame:
    """Declined attempts that the fraud check judged legitimate."""
    return payments_by_outcome(payments, approved=False, is_fraud=False)
