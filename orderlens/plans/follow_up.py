"""Reports that someone acts on: sales to win back, and order files that came late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import tables
from orderlens.functions.feed_lines import order_line_text_fields
from orderlens.functions.money import order_total
from orderlens.functions.timestamps import parse_order_timestamp, utc_year
from orderlens.operators.filters import orders_in_year
from orderlens.plans.feeds import order_data_lines

DAY_MICROS = 86_400_000_000
DELAY_BANDS = (7, 30, 90, 365)


def lost_legitimate_orders(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Orders of a year never paid although an attempt was declined as legitimate, with buyer and amount.

    ``declined_attempts`` counts those attempts.  Repeated order rows merge;
    versions of an order that differ in a column stay apart.
    """
    payments = tables.payment_records(spark, tables_dir).where("order_id is not null")
    attempts = payments.groupBy("order_id").agg(
        F.count_if(~F.col("approved") & ~F.col("fraud_check.is_fraud")).alias("declined_attempts"),
        F.count_if(F.col("approved")).alias("paid"),
    )
    orders = orders_in_year(tables.order_records(spark, tables_dir), year)
    orders = orders.select("order_id", "customer_id", "state", "created_at", order_total().alias("total_amount")).distinct()
    return orders.join(attempts.where("declined_attempts > 0 and paid = 0").drop("paid"), "order_id")


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def order_feed_late_arrivals(spark: SparkSession, tables_dir: str, bands: tuple[int, ...] = DELAY_BANDS) -> DataFrame:
    """Per arrival day (UTC) and delay band, order lines that landed long after the order was placed.

    A line falls in the band with the greatest lower limit, in days, that its
    delay reaches.  ``earlier_year_lines`` counts those placed in an earlier year
    than they arrived in: they change reports already published.
    """
    lines = order_data_lines(tables.order_feed_lines(spark, tables_dir))
    lines = lines.select("arrived_at", order_line_text_fields("line").getField("f5").alias("text"))
    lines = lines.select("arrived_at", parse_order_timestamp("text").alias("created_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("created_at")
    band = F.coalesce(*(F.when(delay >= days * DAY_MICROS, F.lit(days)) for days in sorted(bands, reverse=True)))
    late = lines.withColumn("delay_days_from", band).where("delay_days_from is not null")
    return late.groupBy(_utc_day(F.col("arrived_at")).alias("arrival_day"), "delay_days_from").agg(
        F.count("*").alias("late_lines"), F.count_if(utc_year("created_at") < utc_year("arrived_at")).alias("earlier_year_lines")
    )
