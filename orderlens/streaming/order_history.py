"""A history of all orders, kept up to date as order files arrive.

Each version of an order is stored with the time span in which it was current.
The history lies in parts by a hash of the order id, so a batch of files rewrites
only the parts of its own orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from orderlens.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderlens.sources.parts import PARTS, complete_merges, part_count, read_parts, touched_parts, write_parts
from orderlens.streaming.ingest import logged_arrival, order_file_stream

VALUES = [c for c in ORDER_COLUMNS if c != "order_id"]
HISTORY_COLUMNS = [*ORDER_COLUMNS, "valid_from", "valid_to"]

# A version also keeps the file that brought it, and when and by which file it was last
# confirmed: files that land at the same time may fall in different batches.
_HISTORY_SCHEMA = StructType(
    [
        *ORDER_SCHEMA.fields,
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("source_file", StringType()),
        StructField("seen_at", TimestampType()),
        StructField("seen_file", StringType()),
    ]
)


def create_order_history(orders: DataFrame, path: str, parts: int = PARTS) -> None:
    """Start a history at a new path from orders whose arrival is unknown (``valid_from`` NULL)."""
    others = [f for f in _HISTORY_SCHEMA.fields if f.name not in ORDER_COLUMNS]
    write_parts(orders.select(*ORDER_COLUMNS, *(F.lit(None).cast(f.dataType).alias(f.name) for f in others)), path, parts, 0)


def read_order_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all orders; those with ``valid_to`` NULL are current."""
    return read_parts(spark, path, _HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def merge_versions(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """The history of some parts after newly arrived rows of their orders.

    ``arrived`` has typed order rows with ``arrived_at``, ``source_file`` and their
    place in it, ``block`` and ``row``.  Of an order's rows that arrived at the same time the
    last one counts; one equal to the order's previous row adds nothing.
    """
    place = ["source_file", "block", "row"]
    versions = history.where("valid_from is not null")
    known = (
        versions.select("order_id", F.col("valid_from").alias("arrived_at"), "source_file", *VALUES)
        .unionByName(versions.select("order_id", F.col("seen_at").alias("arrived_at"), F.col("seen_file").alias("source_file"), *VALUES))
        .withColumns({"block": F.lit(-1).cast("long"), "row": F.lit(-1).cast("long")})
    )
    columns = ["order_id", "arrived_at", *place, *VALUES]
    rows = known.select(*columns).unionByName(arrived.select(*columns)).groupBy("order_id", "arrived_at")
    rows = rows.agg(F.max(F.struct(*place, *VALUES)).alias("last")).select("order_id", "arrived_at", "last.*")

    in_time = Window.partitionBy("order_id").orderBy("arrived_at")
    content = F.struct(*VALUES)
    rows = rows.withColumn("is_new", ~content.eqNullSafe(F.lag(content).over(in_time)))
    rows = rows.withColumn("version", F.sum(F.col("is_new").cast("int")).over(in_time))
    made = rows.groupBy("order_id", "version").agg(
        F.min(F.struct("arrived_at", "source_file", *VALUES)).alias("first"), F.max(F.struct("arrived_at", "source_file")).alias("seen")
    )
    made = made.withColumn("valid_to", F.lead("first.arrived_at").over(Window.partitionBy("order_id").orderBy("version"))).select(
        "order_id", *(f"first.{c}" for c in VALUES), F.col("first.arrived_at").alias("valid_from"), "valid_to",
        "first.source_file", F.col("seen.arrived_at").alias("seen_at"), F.col("seen.source_file").alias("seen_file"),
    )
    ends = made.groupBy("order_id").agg(F.min("valid_from").alias("ended"))
    stored = history.where("valid_from is null").join(ends, "order_id", "left").withColumn("valid_to", F.col("ended")).drop("ended")
    return made.unionByName(stored)


def _batch_merger(path: str, arrivals: DataFrame | None):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, batch_id + 1
        if number in complete_merges(spark, path):
            return  # merged before a stop, but not yet recorded in the stream's progress
        # A file's lines reach a task in order.
        arrived = batch.withColumn("row", F.monotonically_increasing_id()).where("order_id is not null")
        arrived = logged_arrival(arrived, arrivals).checkpoint()
        parts = part_count(spark, path)
        touched = touched_parts(arrived, parts)
        if touched:
            write_parts(merge_versions(read_parts(spark, path, _HISTORY_SCHEMA, touched), arrived), path, parts, number)

    return merge


def start_order_history(
    spark: SparkSession,
    source_dir: str,
    history_path: str,
    checkpoint_path: str,
    name_root: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    sep: str = ";",
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Merge the orders of arriving files into the history at ``history_path``.

    A file arrives when it was last modified, unless the delivery log ``arrivals``
    (``file_name``, one row each, and ``arrived_at``) knows it better: storage
    keeps milliseconds at most.  Files are read in the order in which they were
    modified, in any grouping.  Progress lives in ``checkpoint_path``; a batch that
    was merged but not recorded before a stop is not merged again.
    """
    arrival = {"arrived_at": F.col("_metadata.file_modification_time"), "block": F.col("_metadata.file_block_start")}
    orders = order_file_stream(spark, source_dir, name_root or source_dir, sep=sep, max_files_per_trigger=max_files_per_trigger, also=arrival)
    writer = orders.writeStream.foreachBatch(_batch_merger(history_path, arrivals)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
