"""Column expressions built only from Spark's built-in functions.

They run inside whole-stage code generation; none of them is a Python UDF.
"""

from orderlens.functions.fraud import fraud_check_columns
from orderlens.functions.money import order_total, price_times_quantity, round_to_cents
from orderlens.functions.timestamps import (
    parse_order_timestamp,
    utc_year,
    year_bounds,
    year_range_filter,
)

__all__ = [
    "fraud_check_columns",
    "order_total",
    "price_times_quantity",
    "round_to_cents",
    "parse_order_timestamp",
    "utc_year",
    "year_bounds",
    "year_range_filter",
]
