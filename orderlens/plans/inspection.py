"""Inspecting a stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ordering import top_in_order
from orderlens.schemas import REPORT_SORT_KEYS
from orderlens.sources.files import read_report


def inspect_report(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored rows in report order, each with the stored row count.

    The order is the report's full order (state, payment method, creation time,
    order id, total), so the preview does not depend on how the files are
    listed.  The count comes from the Parquet footers; the preview is a top-k.
    """
    stored = read_report(spark, path)
    total = stored.count()
    return top_in_order(stored, REPORT_SORT_KEYS, n=n).withColumn(
        "total_rows", F.lit(total).cast("bigint")
    )
