"""Newly arrived order and payment files, held as raw lines.

A feed table has one row per line of an arrived file: ``file_name``,
``line_no`` (1-based), ``arrived_at`` (when the file landed) and ``line``.
Working on lines keeps the file and line number of every record, which the
quarantine and the order merge need, while parsing with the same rules as the
file readers in ``orderlens.sources.files``.

Stores that load files have one folder per load, with the file's name in the
column ``source_file``, and beside each the list of its files.  A load counts once Spark has marked its folder as
complete; a load that stopped halfway is never read.  A file that a complete
load lists is not loaded again, so reruns add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import tables
from orderlens.functions.feed_lines import (
    is_blank,
    one_json_value,
    order_line_rejection,
    order_line_text_fields,
    order_line_typed_fields,
    payment_line_records,
    payment_line_rejection,
)
from orderlens.functions.timestamps import parse_order_timestamp
from orderlens.operators.skew import HotKeys, salted_join, sized
from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from orderlens.session import prunable_timestamps, setting
from orderlens.sources.files import typed_orders, typed_payments
from orderlens.sources.parts import list_paths

LINE_KEYS = ("file_name", "line_no")
LINE_META = ("file_name", "line_no", "arrived_at")


def order_data_lines(lines: DataFrame) -> DataFrame:
    """Lines of order files that the file reader takes for data: all but blank lines and each file's header.

    The header is the first line that is not blank, whatever it holds.
    """
    filled = lines.where(~is_blank("line"))
    headers = filled.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return filled.join(headers, list(LINE_KEYS), "left_anti")


def parse_order_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Typed order rows of the data lines, with ``file_name``, ``line_no`` and ``arrived_at``.

    Same rules as ``sources.files.read_orders``: positional fields, quoted
    fields may hold the separator, bad fields NULL, short rows padded.
    """
    return typed_order_lines(order_data_lines(lines), sep)


def typed_order_lines(data: DataFrame, sep: str = ";") -> DataFrame:
    """``parse_order_lines`` for lines that are known to hold data."""
    fields = data.select(*LINE_META, order_line_typed_fields("line", sep).alias("f")).select(*LINE_META, "f.*")
    return typed_orders(fields, keep=LINE_META)


def parse_order_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation-time text of every order data line and the instant the order reader makes of it."""
    data = order_data_lines(tables.order_feed_lines(spark, tables_dir))
    text = order_line_text_fields("line").getField("f5")
    return data.select(*LINE_KEYS, text.alias("created_text")).withColumn(
        "created_at", parse_order_timestamp("created_text")
    )


def payment_data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of payment files (JSON Lines files have no header)."""
    return lines.where(~is_blank("line"))


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Typed payment rows of the lines, with ``file_name``, ``line_no`` and ``arrived_at``.

    Same rules as ``sources.files.read_payments``: one row per object, one per
    element of an array line, one all-NULL row for a line that is not JSON.
    """
    records = payment_data_lines(lines).select(
        *LINE_META, F.explode(payment_line_records("line")).alias("r")
    )
    return typed_payments(records.select(*LINE_META, "r.*"), keep=LINE_META)


def _classified(data: DataFrame, reason) -> DataFrame:
    return data.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )


def classify_order_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Every order line but line 1 of each file and empty ones, with ``status`` ('valid' or 'rejected') and ``reason``."""
    data = lines.where("line_no > 1 and line != ''").withColumn("_fields", order_line_text_fields("line", sep))
    return _classified(data, order_line_rejection("line", sep, fields="_fields")).drop("_fields")


def classify_payment_lines(lines: DataFrame) -> DataFrame:
    """Every payment line that is not empty, with ``status`` ('valid' or 'rejected') and ``reason``.

    The session must allow repeated keys (``spark.sql.variant.allowDuplicateKeys``)
    from here on until the result is computed, or lines with one don't count as JSON.
    """
    data = lines.where("line != ''").withColumn("_json", one_json_value("line"))
    return _classified(data, payment_line_rejection("line", parsed="_json")).drop("_json")


def complete_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete loads of a store, one per load."""
    return [mark.rpartition("/")[0] for mark in list_paths(spark, f"{path.rstrip('/')}/load-*/_SUCCESS")]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a store's complete loads, with their ``source_file``."""
    return spark.read.parquet(*complete_loads(spark, path))


def write_load(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Add rows, with their ``source_file``, to a store as one new load.

    ``files`` lists the loaded files (``file_name``), those without rows too.
    """
    load = uuid.uuid4().hex
    # The list comes first: without a complete load beside it, it says nothing.
    files.select("file_name").write.parquet(f"{path.rstrip('/')}/files-{load}")
    with prunable_timestamps(rows.sparkSession):
        rows.write.parquet(f"{path.rstrip('/')}/load-{load}")


def new_files(lines: DataFrame, path: str) -> DataFrame:
    """Names of the files in ``lines`` that no complete load of the store at ``path`` lists."""
    files = lines.select("file_name").distinct()
    loads = complete_loads(lines.sparkSession, path)
    if loads:
        lists = ["/files-".join(load.rsplit("/load-", 1)) for load in loads]
        files = files.join(lines.sparkSession.read.parquet(*lists), "file_name", "left_anti")
    return files


def _quarantine(
    classified: DataFrame, typed_valid, store_path: str, quarantine_path: str
) -> DataFrame:
    # Checkpointed once (to the session's checkpoint folder): both writes and
    # the returned status read it, and a lost executor does not re-run the checks.
    classified = classified.checkpoint(eager=True)
    valid = typed_valid(classified.where(F.col("status") == "valid")).withColumn("source_file", F.col("file_name")).drop(*LINE_META)
    rejected = classified.where(F.col("status") == "rejected").select(
        F.col("file_name").alias("source_file"), *LINE_KEYS, "reason", "line"
    )
    for rows, path in ((valid, store_path), (rejected, quarantine_path)):
        with sized(new_files(classified, path)) as files:
            write_load(rows.join(files.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi"), files, path)
    return classified.select(*LINE_KEYS, "status", "reason")


def quarantine_order_lines(
    lines: DataFrame, store_path: str, quarantine_path: str, sep: str = ";"
) -> DataFrame:
    """Validate order feed lines, load the valid ones and set the rest aside.

    Valid lines go to ``store_path`` as typed order rows, rejected lines to
    ``quarantine_path`` with file, line number, reason and text; both
    skip files they hold already, so a rerun over the same files changes nothing.  Returns one row per data line:
    ``file_name, line_no, status, reason``.  Needs the session's checkpoint
    folder (``spark.checkpoint.dir``).
    """
    return _quarantine(
        classify_order_lines(lines, sep),
        lambda valid: typed_order_lines(valid, sep),
        store_path,
        quarantine_path,
    )


def quarantine_payment_lines(lines: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Validate payment feed lines, load the valid ones and set the rest aside.

    Like ``quarantine_order_lines``; a valid array line loads one payment row
    per element.
    """
    with setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return _quarantine(classify_payment_lines(lines), parse_payment_lines, store_path, quarantine_path)


def latest_feed_orders(feed_rows: DataFrame) -> DataFrame:
    """One feed row per order id: greatest ``arrived_at``, then ``file_name``, then ``line_no``.

    ``max`` of a struct led by the three keys picks the row; it aggregates
    partially in every task, so an order re-sent many times never gathers its
    copies in one task.  Rows without an order id are dropped.
    """
    ranked = F.struct("arrived_at", "file_name", "line_no", *[c for c in ORDER_COLUMNS if c != "order_id"])
    latest = (
        feed_rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(ranked).alias("latest"))
    )
    return latest.select("order_id", *[F.col(f"latest.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])


def upsert_orders(store: DataFrame, feed_rows: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Merge feed orders into an order store.

    A feed order replaces every stored row with its order id; other stored
    rows (and rows with a NULL order id) stay with their repeats.  Merging the
    same feed again gives the same store.  ``hot_keys`` spreads order ids stored very many times over
    several tasks of the anti-join.  ``order_store.merge_orders`` does this to a
    stored table.
    """
    return replace_orders(store, latest_feed_orders(feed_rows), hot_keys)


def replace_orders(store: DataFrame, latest: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """The store with the rows of all order ids in ``latest`` replaced by its rows."""
    latest = latest.select(*ORDER_COLUMNS)
    stored = store.select(*ORDER_COLUMNS)
    kept = salted_join(stored, latest.select("order_id"), "order_id", hot_keys or HotKeys(), "left_anti")
    return kept.unionByName(latest)


def create_payment_store(payments: DataFrame, path: str) -> None:
    """Start a payment store from payment rows whose source file is unknown."""
    files = payments.sparkSession.createDataFrame([], "file_name string")
    write_load(payments.select(*PAYMENT_COLUMNS).withColumn("source_file", F.lit(None).cast("string")), files, path)


def read_payment_store(spark: SparkSession, path: str) -> DataFrame:
    """The payment rows of all complete loads of a store."""
    return read_store(spark, path).select(*PAYMENT_COLUMNS)


def append_payment_lines(spark: SparkSession, lines: DataFrame, store_path: str) -> int:
    """Load payment files that the store does not hold yet; return how many files were loaded.

    All new files form one load, which counts as a whole or not at all, so one
    that is stopped and run again cannot double a file.  Files are compared by
    exact name: a file delivered twice under a second name is loaded twice
    (``redelivered_files`` lists such files).  The session needs a checkpoint
    folder.
    """
    with sized(new_files(lines, store_path)) as files:
        n_files = files.count()
        if n_files:
            fresh = parse_payment_lines(lines.join(files, "file_name", "left_semi"))
            write_load(fresh.select(*PAYMENT_COLUMNS, F.col("file_name").alias("source_file")), files, store_path)
        return n_files


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``arrived_at``, ``line_count`` and a content fingerprint.

    The fingerprint is a pair of sums of per-line hashes of (line number,
    text), so it depends on every line and its position; sums aggregate
    partially, so even a very large file is summarised without gathering its
    lines in one task.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), "line", "line_no").cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file delivered under another name.

    For every group of files with identical content, the first to arrive
    (then the smallest name) is the original; each other member is listed
    with ``original_file`` and both arrival times.  Loading both would double
    their rows, so this is what a loader consults before trusting a rename.
    """
    prints = file_fingerprints(lines)
    key = ["line_count", "_h1", "_h2"]
    originals = prints.groupBy(*key).agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
    return (
        prints.join(originals, key)
        .where(F.col("file_name") != F.col("first.file_name"))
        .select(
            "file_name",
            "arrived_at",
            F.col("first.file_name").alias("original_file"),
            F.col("first.arrived_at").alias("original_arrived_at"),
            "line_count",
        )
    )


def redelivered_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-deliveries in both feeds, tagged ``orders`` or ``payments``."""
    orders = redelivered_files(tables.order_feed_lines(spark, tables_dir)).withColumn("feed", F.lit("orders"))
    payments = redelivered_files(tables.payment_feed_lines(spark, tables_dir)).withColumn("feed", F.lit("payments"))
    cols = ["feed", "file_name", "arrived_at", "original_file", "original_arrived_at", "line_count"]
    return orders.select(*cols).unionByName(payments.select(*cols))
