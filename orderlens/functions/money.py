"""Money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def price_times_quantity(unit_price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Unit price times quantity in double precision, the float price taken at its exact value."""
    return _col(unit_price).cast("double") * _col(quantity).cast("double")


def round_to_cents(amount: str | Column) -> Column:
    """Round a double to two decimals, halves away from zero (judged on its shortest decimal form)."""
    return F.round(_col(amount), 2)


def order_total(unit_price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Order line total: unit price times quantity, rounded to cents.

    Prices are stored as 32-bit floats.  The float is widened to double at its
    exact binary value (so a price written as 1.005 is really 1.00499999523...),
    multiplied by the quantity in double precision and rounded to two decimals
    with halves away from zero.  Spark's ``round`` on a double judges the half on
    the shortest decimal form of the product, so 0.125 gives 0.13 and 99999.99
    times 7 gives 699999.95.  NULL in either factor gives NULL, NaN stays NaN.

    Cent-exact money would need decimal prices in the source files; with float
    prices this reproduces what any Spark job over the same files computes.
    """
    return round_to_cents(price_times_quantity(unit_price, quantity))


# The total in DuckDB SQL, for checking: widen to double, multiply, and round
# the shortest decimal form of the product half away from zero.  ``{price}``
# and ``{qty}`` are the two column expressions.
ORDER_TOTAL_SQL = (
    "CASE WHEN isnan(CAST({price} AS DOUBLE) * CAST({qty} AS DOUBLE))"
    " OR isinf(CAST({price} AS DOUBLE) * CAST({qty} AS DOUBLE))"
    " THEN CAST({price} AS DOUBLE) * CAST({qty} AS DOUBLE)"
    " ELSE CAST(round(CAST(CAST(CAST({price} AS DOUBLE) * CAST({qty} AS DOUBLE) AS VARCHAR)"
    " AS DECIMAL(38, 18)), 2) AS DOUBLE) END"
)
