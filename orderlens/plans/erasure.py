"""Erasure of chosen buyers from stored tables, raw file lines and reports.

Nothing is changed in place: every table is written anew without the buyers' rows.
Once the new folders have taken the place of the old ones, their owner deletes those.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import tables
from orderlens.functions.feed_lines import is_blank, order_line_typed_fields, payment_line_records
from orderlens.operators.skew import find_hot_keys, salted_join, sized
from orderlens.plans.feeds import complete_loads, read_store
from orderlens.sources.files import write_report

_KEY = "_erased_key"


def loose_key(order_id: str | Column) -> Column:
    """An order id without spaces at both ends and with A to Z in lower case; NULL if nothing is left."""
    key = F.translate(F.trim(order_id), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(~is_blank(key), key)


def _is_buyer(customer_id: Column, customer_ids: Iterable[int]) -> Column:
    return F.coalesce(customer_id.isin(*customer_ids), F.lit(False))


def erased_orders(orders: DataFrame, order_lines: DataFrame, customer_ids: Iterable[int]) -> DataFrame:
    """Loose keys of all orders that a stored row or a file line gives to one of the buyers."""
    fields = order_lines.select(order_line_typed_fields("line").alias("f")).select("f.order_id", "f.customer_id")
    rows = orders.select("order_id", "customer_id").union(fields).where(_is_buyer(F.col("customer_id"), customer_ids))
    return rows.select(loose_key("order_id").alias(_KEY)).where(f"{_KEY} is not null").distinct()


def _without(rows: DataFrame, key: Column, erased: DataFrame) -> DataFrame:
    # One order may have a large share of all payments.
    hot = find_hot_keys(rows, erased, key, how="left_anti")
    return salted_join(rows.withColumn(_KEY, key), erased, _KEY, hot, "left_anti").select(*rows.columns)


def erase_order_rows(orders: DataFrame, erased: DataFrame, customer_ids: Iterable[int]) -> DataFrame:
    """Order rows that name neither a buyer nor an erased order."""
    return _without(orders, loose_key("order_id"), erased).where(~_is_buyer(F.col("customer_id"), customer_ids))


def erase_order_lines(lines: DataFrame, erased: DataFrame, customer_ids: Iterable[int]) -> DataFrame:
    """Lines of order files that name neither a buyer nor an erased order; a file's first line may hold data too."""
    fields = order_line_typed_fields("line")
    return _without(lines, loose_key(fields["order_id"]), erased).where(~_is_buyer(fields["customer_id"], customer_ids))


def erase_payment_rows(payments: DataFrame, erased: DataFrame) -> DataFrame:
    """Payment or report rows that name no erased order."""
    return _without(payments, loose_key("order_id"), erased)


def erase_payment_lines(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Lines of payment files that name no erased order, neither as a payment's order id nor anywhere between double quotes.

    The second rule finds orders in broken lines, from which no payment can be read.
    """
    quoted = F.split("line", '"', -1)
    quoted = F.slice(quoted, 2, F.greatest(F.size(quoted) - 2, F.lit(0)))
    named = F.transform(F.concat(quoted, F.transform(payment_line_records("line"), lambda r: r["id_pedido"])), loose_key)
    named = F.explode(F.array_distinct(named))
    hot = find_hot_keys(lines, erased, named, how="left_semi")
    named = lines.select("file_name", "line_no", named.alias(_KEY)).where(f"{_KEY} is not null")
    found = salted_join(named, erased, _KEY, hot, "left_semi").select("file_name", "line_no").distinct()
    return lines.join(found, ["file_name", "line_no"], "left_anti")


def erase_buyers(spark: SparkSession, tables_dir: str, reports_path: str, target_dir: str, customer_ids: Iterable[int]) -> DataFrame:
    """Write the four order and payment tables and the yearly reports without the given buyers.

    An order goes if any stored row or file line gives it to one of the buyers, and with
    it all that names it, whatever the spaces around its id and the case of A to Z.
    Everything else stays as it is, repeats included.

    The new tables lie in ``target_dir`` under their names, the reports (made by
    ``write_report_by_year``) under ``reports``; read each with ``feeds.read_store``.
    A run that was stopped is completed by running it again with the same
    ``target_dir``: what is complete there is not written again.  Returns one row per
    table: ``store``, ``rows_before`` and ``rows_erased``.  The session needs a checkpoint folder.
    """
    buyers = list(customer_ids)
    names = ["order_records", "payment_records", "order_feed_lines", "payment_feed_lines"]
    orders, payments, order_lines, payment_lines = before = [tables.read_table(spark, tables_dir, name) for name in names]
    left = {}
    with sized(erased_orders(orders, order_lines, buyers)) as erased:
        kept = {
            "order_records": lambda: erase_order_rows(orders, erased, buyers),
            "payment_records": lambda: erase_payment_rows(payments, erased),
            "order_feed_lines": lambda: erase_order_lines(order_lines, erased, buyers),
            "payment_feed_lines": lambda: erase_payment_lines(payment_lines, erased),
            "reports": lambda: erase_payment_rows(spark.read.parquet(reports_path), erased),
        }
        for name, rows in kept.items():
            store = f"{target_dir}/{name}"
            done = complete_loads(spark, store)
            left[name] = read_store(spark, store).count() if done else write_report(rows(), f"{store}/load-{uuid.uuid4().hex}")
    counts = [(name, rows.count()) for name, rows in zip(names, before)]
    return spark.createDataFrame([(name, n, n - left[name]) for name, n in counts], "store string, rows_before long, rows_erased long")
