"""Small hand-built order and payment rows, including odd ones, all made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from orderlens.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def naive(text: str) -> datetime:
    return datetime.fromisoformat(text)


# Each excluded row fails exactly one condition.
EDGE_ORDERS = [
    ("E01", None, 19.99, 3, ts("2025-01-01 00:00:00"), "SP", None),
    ("E02", None, 0.125, 1, ts("2025-12-31 23:59:59.999999"), "SP", None),
    ("E03", None, 10.0, 1, ts("2024-12-31 23:59:59.999999"), "SP", None),
    ("E04", None, 10.0, 1, ts("2026-01-01 00:00:00"), "SP", None),
    ("E05", None, 10.0, 1, ts("2025-05-01 00:00:00"), "RJ", None),
    ("E06", None, 10.0, 1, ts("2025-05-01 00:00:00"), "RJ", None),
    ("E07", None, None, 2, ts("2025-05-01 00:00:00"), None, None),
    ("E08", None, 1.005, 1, ts("2025-05-01 00:00:00"), "SP", None),
    ("E09", None, 99999.99, 7, ts("2025-05-01 00:00:00"), "SP", None),
    (None, None, 10.0, 1, ts("2025-05-01 00:00:00"), "SP", None),
]
EDGE_PAYMENTS = [
    ("E01", "CARD", None, False, (False, 0.1)),
    ("E01", "CARD", None, False, (False, 0.1)),
    ("E01", "SLIP", None, False, (False, 0.1)),
    ("E02", "CARD", None, False, (False, 0.1)),
    ("E03", "CARD", None, False, (False, 0.1)),
    ("E04", "CARD", None, False, (False, 0.1)),
    ("E05", "CARD", None, True, (False, 0.1)),
    ("E05", "CARD", None, False, (True, 0.9)),
    ("E05", "CARD", None, None, (False, 0.1)),
    ("E05", "CARD", None, False, (None, 0.1)),
    ("E05", "CARD", None, False, None),
    ("e06", "CARD", None, False, (False, 0.1)),
    ("E07", "CARD", None, False, (False, 0.1)),
    ("E08", None, None, False, (False, 0.1)),
    ("E09", "CARD", None, False, (False, 0.1)),
    (None, "CARD", None, False, (False, 0.1)),
]
EDGE_REPORT_2025 = [
    ("E07", None, "CARD", None, naive("2025-05-01 00:00:00")),
    ("E08", "SP", None, 1.0, naive("2025-05-01 00:00:00")),
    ("E01", "SP", "CARD", 59.97, naive("2025-01-01 00:00:00")),
    ("E01", "SP", "CARD", 59.97, naive("2025-01-01 00:00:00")),
    ("E09", "SP", "CARD", 699999.95, naive("2025-05-01 00:00:00")),
    ("E02", "SP", "CARD", 0.13, naive("2025-12-31 23:59:59.999999")),
    ("E01", "SP", "SLIP", 59.97, naive("2025-01-01 00:00:00")),
]


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def payments_df(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)
