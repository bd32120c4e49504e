"""Readers and writers for order CSV files, payment JSON Lines files and reports.

Readers never infer a schema: the order and payment schemas are fixed, so the
scan starts without a pass over the data and a malformed file cannot change
the column types.  Both readers are permissive: a field that does not parse
becomes NULL and its row stays.  Plain and gzip files are read alike (by file
extension); a gzip file cannot be split, so a feed should come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timestamps import parse_order_timestamp
from orderlens.session import prunable_timestamps
from orderlens.schemas import (
    FRAUD_CHECK_TYPE,
    ORDER_COLUMNS,
    ORDER_FILE_SCHEMA,
    PAYMENT_FILE_SCHEMA,
    REPORT_COLUMNS,
)


def order_csv_options(sep: str = ";") -> dict[str, str]:
    """Options of the order file format: positional fields, one header line."""
    return {"header": "true", "sep": sep, "mode": "PERMISSIVE", "enforceSchema": "true"}


def typed_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order rows scanned with ``ORDER_FILE_SCHEMA`` -> typed order rows (plus ``keep``)."""
    return raw.withColumn("created_at", parse_order_timestamp("created_at")).select(*keep, *ORDER_COLUMNS)


def read_orders(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a folder of order files (``;``-separated text with a header line).

    Fields bind by position: order_id, product, unit_price (32-bit float),
    quantity, created_at, state, customer_id; header names are ignored.  Each
    file's first non-empty line is its header; empty lines yield no row.  A
    double-quoted field may hold the separator.  Text keeps its spaces and
    case.  Short rows are padded with NULL, extra fields dropped, and a field
    that does not parse (``1234,50`` as a price, ``2.0`` as a quantity) is NULL.
    ``created_at`` is read by ``functions.timestamps.parse_order_timestamp``.
    """
    raw = spark.read.schema(ORDER_FILE_SCHEMA).options(**order_csv_options(sep)).csv(path)
    return typed_orders(raw)


def typed_payments(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payment rows scanned with ``PAYMENT_FILE_SCHEMA`` -> typed payment rows (plus ``keep``).

    The fraud struct is renamed by a struct cast, which keeps a NULL struct NULL.
    """
    return raw.select(
        *keep,
        F.col("id_pedido").alias("order_id"),
        F.col("forma_pagamento").alias("payment_method"),
        F.col("valor_pagamento").alias("amount"),
        F.col("status").alias("approved"),
        F.col("avaliacao_fraude").cast(FRAUD_CHECK_TYPE).alias("fraud_check"),
    )


def payment_json_options() -> dict[str, str]:
    """Options of the payment file format: permissive, and no NaN/Infinity from text."""
    return {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON Lines payment files.

    Keys bind by exact, case-sensitive name (``Status`` is not ``status``);
    unknown keys are ignored.  A line holding an array yields one row per
    element; a line that is not JSON yields one all-NULL row.  A value of the
    wrong JSON type makes only its field NULL (``"false"`` or ``0`` is not a
    boolean, a number written as a string -- "NaN" included -- is not a
    number); a numeric order id becomes its digits.
    """
    raw = spark.read.schema(PAYMENT_FILE_SCHEMA).options(**payment_json_options()).json(path)
    return typed_payments(raw)


def write_report(report: DataFrame, path: str, count_rows: bool = True) -> int | None:
    """Write a report as Parquet to ``path``, replacing what the folder held.

    Returns the number of rows written, counted while writing (no second pass
    over the inputs).  An empty report still leaves a readable folder with the
    report's columns.  Replacing is not atomic: the old files are deleted when
    the write starts, so a failed write leaves no report until a rerun succeeds;
    a rerun always leaves exactly one full report.
    """
    if not count_rows:
        with prunable_timestamps(report.sparkSession):
            report.write.mode("overwrite").parquet(path)
        return None
    observation = Observation("report_write")
    # Observed after the sort: the count sees each written row once.
    observed = report.observe(observation, F.count(F.lit(1)).alias("rows"))
    with prunable_timestamps(report.sparkSession):
        observed.write.mode("overwrite").parquet(path)
    return int(observation.get["rows"])


def write_report_by_year(report_by_year: DataFrame, path: str) -> None:
    """Write a multi-year report as Parquet, one folder per ``report_year``.

    Each task writes its own rows into the year folders it touches; no shuffle
    puts a whole year into one task.
    """
    with prunable_timestamps(report_by_year.sparkSession):
        report_by_year.write.mode("overwrite").partitionBy("report_year").parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report with the schema stored in its Parquet files."""
    return spark.read.parquet(path)


def read_report_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by ``write_report_by_year``; the year comes from the folder names."""
    return spark.read.parquet(path).select("report_year", *REPORT_COLUMNS)
