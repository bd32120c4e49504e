"""The stored tables the reports read.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``order_records`` and ``payment_records`` (typed rows from earlier scans) and
``order_feed_lines`` and ``payment_feed_lines`` (raw lines of newly arrived
files, with ``file_name``, ``line_no`` and ``arrived_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS

FEED_LINE_COLUMNS = ["file_name", "line_no", "arrived_at", "line"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_records").select(*ORDER_COLUMNS)


def payment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_records").select(*PAYMENT_COLUMNS)


def order_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed_lines").select(*FEED_LINE_COLUMNS)


def payment_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_feed_lines").select(*FEED_LINE_COLUMNS)
