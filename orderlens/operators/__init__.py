"""DataFrame -> DataFrame steps of the reports."""

from orderlens.operators.aggregates import (
    declined_legitimate_rate,
    distinct_orders_by_state,
    report_row_count,
    report_summary,
    retry_storms,
)
from orderlens.operators.filters import (
    declined_legitimate_payments,
    orders_in_year,
    payments_by_fraud_verdict,
    payments_by_outcome,
    payments_by_status,
)
from orderlens.operators.joins import orders_join_payments, report_projection
from orderlens.operators.ordering import number_in_order, sort_report, top_in_order
from orderlens.operators.skew import HotKeys, find_hot_keys, salted_inner_join, salted_join

__all__ = [
    "HotKeys",
    "declined_legitimate_payments",
    "declined_legitimate_rate",
    "find_hot_keys",
    "distinct_orders_by_state",
    "number_in_order",
    "orders_in_year",
    "orders_join_payments",
    "payments_by_fraud_verdict",
    "payments_by_outcome",
    "payments_by_status",
    "report_projection",
    "report_row_count",
    "report_summary",
    "retry_storms",
    "salted_inner_join",
    "salted_join",
    "sort_report",
    "top_in_order",
]
