"""The declined-but-legitimate report as a stream over arriving payment files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.money import order_total
from orderlens.operators.filters import declined_legitimate_payments, orders_in_year
from orderlens.operators.skew import find_hot_keys, salted_inner_join
from orderlens.plans.order_store import read_order_store
from orderlens.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from orderlens.sources.files import write_report
from orderlens.streaming.ingest import payment_file_stream


def _qualifying_payments(spark: SparkSession, payment_dir: str, **reader) -> DataFrame:
    payments = declined_legitimate_payments(payment_file_stream(spark, payment_dir, payment_dir, **reader))
    return payments.where(F.col("order_id").isNotNull()).select("order_id", "payment_method")


def _year_orders(orders: DataFrame, year: int) -> DataFrame:
    return orders_in_year(orders, year).select("order_id", "state", "created_at", order_total().alias("total_amount"))


def declined_legitimate_report_stream(
    spark: SparkSession,
    payment_dir: str,
    orders: DataFrame,
    year: int = 2025,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming report rows as a plain stream-static inner join.

    Each arriving declined-but-legitimate attempt on an order of ``year``
    gives one row per matching order row.  Rows are final when emitted, so the
    stream needs no state and no watermark.  ``start_declined_legitimate_report_stream``
    runs the same join per micro-batch, with hot order ids spread over several tasks.
    """
    payments = _qualifying_payments(spark, payment_dir, max_files_per_trigger=max_files_per_trigger)
    return payments.join(_year_orders(orders, year), "order_id", "inner").select(*REPORT_COLUMNS)


def _batch_writer(order_store: str, year: int, output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempts = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Only the parts of the store that hold this batch's orders are read.
            orders = _year_orders(read_order_store(batch.sparkSession, order_store, attempts), year)
            # Adaptive execution broadcasts the batch if its measured size is small.
            hot = find_hot_keys(orders.select("order_id"), attempts.select("order_id"), "order_id")
            rows = salted_inner_join(orders, attempts, "order_id", hot)
            # One folder per batch id, replaced on replay: a batch that ran but
            # was not committed before a stop is written again, not twice.
            write_report(rows.select(*REPORT_COLUMNS), f"{output_path}/batch_id={batch_id}", count_rows=False)
        finally:
            attempts.unpersist()

    return write


def start_declined_legitimate_report_stream(
    spark: SparkSession,
    payment_dir: str,
    order_store: str,
    output_path: str,
    checkpoint_path: str,
    year: int = 2025,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append streaming report rows below ``output_path``, one folder per micro-batch.

    ``order_store`` is the path of a store made by ``plans.order_store``; each batch
    sees the orders merged by then.  Progress lives in ``checkpoint_path``: a
    restart resumes after the last committed batch and replays an uncommitted one
    into the same folder, so no file is lost and none counted twice.  Read the
    result with ``read_streamed_report``.
    """
    attempts = _qualifying_payments(spark, payment_dir, max_files_per_trigger=max_files_per_trigger)
    # A first, empty part: the report can be read before any file has arrived.
    write_report(spark.createDataFrame([], REPORT_SCHEMA), f"{output_path}/batch_id=-1", count_rows=False)
    writer = attempts.writeStream.foreachBatch(_batch_writer(order_store, year, output_path))
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_streamed_report(spark: SparkSession, output_path: str) -> DataFrame:
    """All rows the streaming report has written so far."""
    return spark.read.parquet(output_path).select(*REPORT_COLUMNS)
