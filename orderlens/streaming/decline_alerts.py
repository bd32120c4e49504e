"""Alerts for orders left unpaid after a payment was declined although legitimate.

The alerts are raised while payment files arrive, as soon as an order's waiting
time has passed, so that someone can still save the sale.  What is known of each
order lies in parts by a hash of the order id: a batch of files rewrites only the
parts of its own orders and of those that fall due.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from orderlens.sources.files import write_report
from orderlens.sources.parts import PARTS, complete_merges, part_count, read_parts, touched_parts, write_parts
from orderlens.streaming.ingest import logged_arrival, payment_file_stream

WAITING_TIME = timedelta(hours=48)

ALERT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("declined_at", TimestampType()),
        StructField("deadline", TimestampType()),
        StructField("attempts", LongType()),
    ]
)

# ``paid`` means in time; ``raised_in`` is the merge that raised the order's alert.
_STATE_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("declined_at", TimestampType()),
        StructField("attempts", LongType()),
        StructField("paid", BooleanType()),
        StructField("raised_in", LongType()),
    ]
)


def create_alert_state(payments: DataFrame, path: str, parts: int = PARTS) -> None:
    """Start the state at a new path; orders that ``payments`` has an approved row of never give an alert."""
    paid = payments.where("approved and order_id is not null").select("order_id").distinct()
    new = {"declined_at": None, "attempts": 0, "paid": True, "raised_in": None}
    write_parts(paid.select("order_id", *(F.lit(v).cast(_STATE_SCHEMA[c].dataType).alias(c) for c, v in new.items())), path, parts, 0)


def summarise_attempts(payments: DataFrame) -> DataFrame:
    """Attempts per order and arrival time, whether one was approved, and whether one was declined although legitimate.

    These sums are built in every task first, so an order with very many attempts
    leaves one row per file.
    """
    return payments.groupBy("order_id", "arrived_at").agg(
        F.count("*").alias("attempts"),
        F.coalesce(F.bool_or("approved"), F.lit(False)).alias("paid"),
        F.coalesce(F.bool_or(~F.col("approved") & ~F.col("fraud_check.is_fraud")), F.lit(False)).alias("declined"),
    )


def _is_due(now_micros: int, waiting_time: timedelta):
    return ~F.col("paid") & F.col("raised_in").isNull() & (F.col("declined_at") < F.timestamp_micros(F.lit(now_micros)) - F.lit(waiting_time))


def merge_attempts(state: DataFrame, arrived: DataFrame, now_micros: int, number: int, waiting_time: timedelta = WAITING_TIME) -> DataFrame:
    """The state of some parts after newly arrived attempts of their orders (see ``summarise_attempts``).

    Orders whose deadline lies before ``now_micros``, the latest arrival, are marked
    as raised in merge ``number``.  Attempts after an order's deadline change nothing.
    """
    stored = state.withColumn("arrived_at", F.lit(None).cast("timestamp"))
    fresh = arrived.select(
        "order_id", F.when(F.col("declined"), F.col("arrived_at")).alias("declined_at"), "attempts", "paid", F.lit(None).cast("long").alias("raised_in"), "arrived_at"
    )
    rows = stored.unionByName(fresh).withColumn("declined_at", F.min("declined_at").over(Window.partitionBy("order_id")))
    in_time = F.col("arrived_at").isNull() | F.col("declined_at").isNull() | (F.col("arrived_at") <= F.col("declined_at") + F.lit(waiting_time))
    merged = rows.groupBy("order_id").agg(
        F.first("declined_at").alias("declined_at"),
        F.sum(F.when(in_time, F.col("attempts")).otherwise(0)).alias("attempts"),
        F.bool_or(in_time & F.col("paid")).alias("paid"),
        F.max("raised_in").alias("raised_in"),
    )
    return merged.withColumn("raised_in", F.when(_is_due(now_micros, waiting_time), F.lit(number)).otherwise(F.col("raised_in")).cast("long"))


def _batch_writer(state_path: str, output_path: str, waiting_time: timedelta, arrivals: DataFrame | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, batch_id + 1
        # A batch merged before a stop, but not yet recorded in the stream's progress, only writes its alerts again.
        if number not in complete_merges(spark, state_path):
            arrived = summarise_attempts(logged_arrival(batch, arrivals)).checkpoint()
            now = arrived.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
            if now is None:
                return
            arrived, parts = arrived.where("order_id is not null"), part_count(spark, state_path)
            due = read_parts(spark, state_path, _STATE_SCHEMA).where(_is_due(now, waiting_time))
            touched = touched_parts(arrived.select("order_id").union(due.select("order_id")), parts)
            write_parts(merge_attempts(read_parts(spark, state_path, _STATE_SCHEMA, touched), arrived, now, number, waiting_time), state_path, parts, number)
        raised = read_parts(spark, state_path, _STATE_SCHEMA).where(F.col("raised_in") == number)
        alerts = raised.withColumn("deadline", F.col("declined_at") + F.lit(waiting_time)).select(*ALERT_SCHEMA.names)
        write_report(alerts, f"{output_path}/batch_id={batch_id}", count_rows=False)

    return write


def start_unrecovered_decline_alerts(
    spark: SparkSession,
    payment_dir: str,
    state_path: str,
    output_path: str,
    checkpoint_path: str,
    waiting_time: timedelta = WAITING_TIME,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name_root: str | None = None,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Append an alert for each order still unpaid when its waiting time is over.

    The waiting time starts when the first attempt arrives that was declined although
    legitimate, and it is over once a later file arrives.  An approved attempt up to
    then prevents the alert, one that comes later does not withdraw it.  ``attempts``
    counts the order's attempts up to then.  Files count in the order in which they
    were modified, in any grouping; ``arrivals`` (``file_name``, one row each, and
    ``arrived_at``) may give their times more exactly.  Files without any row don't
    move time on.

    ``state_path`` was made by ``create_alert_state``.  Alerts lie in one folder per
    batch, which a replayed batch replaces; read them with ``read_alerts``.
    """
    payments = payment_file_stream(
        spark, payment_dir, name_root or payment_dir, max_files_per_trigger=max_files_per_trigger, also={"arrived_at": F.col("_metadata.file_modification_time")}
    )
    # A first, empty part: the alerts can be read before any file has arrived.
    write_report(spark.createDataFrame([], ALERT_SCHEMA), f"{output_path}/batch_id=-1", count_rows=False)
    writer = payments.writeStream.foreachBatch(_batch_writer(state_path, output_path, waiting_time, arrivals)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(output_path).select(*ALERT_SCHEMA.names)
