"""Access to the nested fraud check of a payment attempt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraud_check_columns(fraud_check: str = "fraud_check") -> list[Column]:
    """``assessed``, ``is_fraud`` and ``score`` lifted out of the fraud struct.

    ``assessed`` tells a missing check (NULL struct) from a present one whose
    fields are NULL.  Field access on a NULL struct yields NULL.
    """
    fc = F.col(fraud_check)
    return [
        fc.isNotNull().alias("assessed"),
        fc.getField("is_fraud").alias("is_fraud"),
        fc.getField("score").alias("score"),
    ]
