"""The order/payment join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.money import order_total
from orderlens.schemas import REPORT_COLUMNS


def orders_join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order row paired with every payment row naming the same order id.

    Keys compare exactly (case, spaces and Unicode count) and NULL matches
    nothing; repeated rows on either side multiply.  Output: ``order_id``, the
    other order columns, then the other payment columns.

    Both sides grow with sales, so no broadcast is forced: Spark broadcasts a
    side only when its measured size is under the broadcast threshold (adaptive
    execution re-plans with the real shuffle sizes) and otherwise shuffles both
    sides on the key.  A retry storm puts a large share of all payments on one
    order id: ``operators.skew.salted_join`` with keys from ``find_hot_keys``
    spreads such keys explicitly; without it, adaptive skew-join handling
    splits the key's shuffle partition into map-output slices joined against
    copies of the matching order partition.
    """
    return orders.join(payments, on="order_id", how="inner")


def report_projection(pairs: DataFrame) -> DataFrame:
    """The five report columns of joined order/payment pairs.

    ``order_id`` is the shared join key (a using-join keeps one copy);
    ``state`` and ``created_at`` come from the order, ``payment_method`` from
    the payment and ``total_amount`` is the order line total.
    """
    return pairs.select("order_id", "state", "payment_method", order_total().alias("total_amount"), "created_at").select(
        *REPORT_COLUMNS
    )
