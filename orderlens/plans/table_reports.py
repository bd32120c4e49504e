"""Reports over a folder of stored tables (see ``orderlens.tables``).

Each function takes a session and the table folder and returns a lazy
DataFrame.  Beside each one, where the result can be stated exactly, an SQL
constant says the same thing over tables ``order_records`` and
``payment_records`` in DuckDB's dialect; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import tables
from orderlens.functions.fraud import fraud_check_columns
from orderlens.functions.money import ORDER_TOTAL_SQL, order_total, price_times_quantity as product_of, round_to_cents
from orderlens.functions.timestamps import utc_year
from orderlens.operators import aggregates, filters, joins, ordering, skew
from orderlens.plans import report
from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS, REPORT_SORT_KEYS

_UTC_2025 = ("TIMESTAMPTZ '2025-01-01 00:00:00+00'", "TIMESTAMPTZ '2026-01-01 00:00:00+00'")


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.order_records(spark, tables_dir), tables.payment_records(spark, tables_dir)


# The report in SQL: orders created in [start, end) paired with payments of a
# status and a verdict.  ``{start}``/``{end}`` are TIMESTAMPTZ literals.
PAYMENT_OUTCOME_REPORT_SQL_TEMPLATE = (
    "SELECT o.order_id, o.state, p.payment_method, "
    + ORDER_TOTAL_SQL.format(price="o.unit_price", qty="o.quantity")
    + " AS total_amount, o.created_at"
    " FROM order_records o JOIN payment_records p ON o.order_id = p.order_id"
    " WHERE o.created_at >= {start} AND o.created_at < {end}"
    " AND p.approved = {approved} AND p.fraud_check.is_fraud = {is_fraud}"
)
REPORT_ORDER_SQL = (
    "state NULLS FIRST, payment_method NULLS FIRST, created_at NULLS FIRST,"
    " order_id NULLS FIRST, total_amount NULLS FIRST"
)
DECLINED_LEGITIMATE_REPORT_ROWS_SQL = PAYMENT_OUTCOME_REPORT_SQL_TEMPLATE.format(
    start=_UTC_2025[0], end=_UTC_2025[1], approved="false", is_fraud="false"
)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with ``total_amount``: unit price times quantity, rounded to cents."""
    return tables.order_records(spark, tables_dir).withColumn("total_amount", order_total())


ORDER_TOTALS_SQL = (
    "SELECT *, " + ORDER_TOTAL_SQL.format(price="unit_price", qty="quantity") + " AS total_amount"
    " FROM order_records"
)


def price_times_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row's unrounded amount: the float price at its exact value times quantity."""
    orders = tables.order_records(spark, tables_dir)
    return orders.select("order_id", "unit_price", "quantity", product_of().alias("amount"))


PRICE_TIMES_QUANTITY_SQL = (
    "SELECT order_id, unit_price, quantity, CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) AS amount"
    " FROM order_records"
)


def round_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row's unrounded amount and the amount rounded to cents."""
    orders = tables.order_records(spark, tables_dir).select("order_id", product_of().alias("amount"))
    return orders.withColumn("rounded_amount", round_to_cents("amount"))


ROUND_AMOUNT_SQL = (
    "SELECT order_id, CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) AS amount, "
    + ORDER_TOTAL_SQL.format(price="unit_price", qty="quantity")
    + " AS rounded_amount FROM order_records"
)


def order_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row's creation time and its calendar year in UTC (NULL without a time)."""
    orders = tables.order_records(spark, tables_dir)
    return orders.select("order_id", "created_at", utc_year("created_at").alias("order_year"))


ORDER_YEAR_SQL = "SELECT order_id, created_at, CAST(year(created_at) AS INTEGER) AS order_year FROM order_records"


def report_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order/payment pair with the five report columns, no filter and no order."""
    orders, payments = _both(spark, tables_dir)
    hot = skew.find_hot_keys(orders.select("order_id"), payments.select("order_id"), "order_id")
    pairs = skew.salted_inner_join(
        orders.select("order_id", "state", "created_at", "unit_price", "quantity"),
        payments.select("order_id", "payment_method"),
        "order_id",
        hot,
    )
    return joins.report_projection(pairs)


REPORT_PROJECTION_SQL = (
    "SELECT o.order_id, o.state, p.payment_method, "
    + ORDER_TOTAL_SQL.format(price="o.unit_price", qty="o.quantity")
    + " AS total_amount, o.created_at"
    " FROM order_records o JOIN payment_records p ON o.order_id = p.order_id"
)


def orders_in_year(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Order rows created in ``year``, counted in UTC."""
    return filters.orders_in_year(tables.order_records(spark, tables_dir), year)


ORDERS_IN_YEAR_SQL = (
    f"SELECT * FROM order_records WHERE created_at >= {_UTC_2025[0]} AND created_at < {_UTC_2025[1]}"
)


def payments_by_status(spark: SparkSession, tables_dir: str, approved: bool = False) -> DataFrame:
    """Payment attempts with the given status (declined by default)."""
    return filters.payments_by_status(tables.payment_records(spark, tables_dir), approved)


PAYMENTS_BY_STATUS_SQL = "SELECT * FROM payment_records WHERE approved = false"


def payments_by_fraud_verdict(spark: SparkSession, tables_dir: str, is_fraud: bool = False) -> DataFrame:
    """Payment attempts whose fraud check gives the verdict (legitimate by default)."""
    return filters.payments_by_fraud_verdict(tables.payment_records(spark, tables_dir), is_fraud)


PAYMENTS_BY_FRAUD_VERDICT_SQL = "SELECT * FROM payment_records WHERE fraud_check.is_fraud = false"


def declined_legitimate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declined attempts that the fraud check judged legitimate."""
    return filters.declined_legitimate_payments(tables.payment_records(spark, tables_dir))


DECLINED_LEGITIMATE_PAYMENTS_SQL = (
    "SELECT * FROM payment_records WHERE approved = false AND fraud_check.is_fraud = false"
)


def orders_join_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row paired with every payment row of the same order id (hot ids spread)."""
    orders, payments = _both(spark, tables_dir)
    hot = skew.find_hot_keys(orders.select("order_id"), payments.select("order_id"), "order_id")
    return skew.salted_inner_join(orders, payments, "order_id", hot).select(*ORDER_COLUMNS, *PAYMENT_COLUMNS[1:])


ORDERS_JOIN_PAYMENTS_SQL = (
    "SELECT o.order_id, o.product, o.unit_price, o.quantity, o.created_at, o.state, o.customer_id,"
    " p.payment_method, p.amount, p.approved, p.fraud_check"
    " FROM order_records o JOIN payment_records p ON o.order_id = p.order_id"
)


def fraud_check_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment attempts with the fraud verdict and score as plain columns."""
    payments = tables.payment_records(spark, tables_dir)
    return payments.select("order_id", "payment_method", "amount", "approved", *fraud_check_columns())


FRAUD_CHECK_FIELDS_SQL = (
    "SELECT order_id, payment_method, amount, approved, fraud_check IS NOT NULL AS assessed,"
    " fraud_check.is_fraud AS is_fraud, fraud_check.score AS score FROM payment_records"
)


def declined_legitimate_report(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """The flagship report: orders of ``year`` with their declined-but-legitimate attempts, sorted."""
    orders, payments = _both(spark, tables_dir)
    return report.balanced_declined_legitimate_report(orders, payments, year=year)


DECLINED_LEGITIMATE_REPORT_SQL = DECLINED_LEGITIMATE_REPORT_ROWS_SQL + " ORDER BY " + REPORT_ORDER_SQL


def payment_outcome_report(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2024,
    approved: bool = False,
    is_fraud: bool = True,
) -> DataFrame:
    """The report with its three settings; by default declined attempts judged fraudulent in 2024."""
    orders, payments = _both(spark, tables_dir)
    hot = report.report_hot_keys(orders, payments, year=year, approved=approved, is_fraud=is_fraud)
    return report.payment_outcome_report(
        orders, payments, year=year, approved=approved, is_fraud=is_fraud, hot_keys=hot
    )


PAYMENT_OUTCOME_REPORT_SQL = (
    PAYMENT_OUTCOME_REPORT_SQL_TEMPLATE.format(
        start="TIMESTAMPTZ '2024-01-01 00:00:00+00'",
        end="TIMESTAMPTZ '2025-01-01 00:00:00+00'",
        approved="false",
        is_fraud="true",
    )
    + " ORDER BY "
    + REPORT_ORDER_SQL
)


def declined_legitimate_report_local_time(
    spark: SparkSession, tables_dir: str, year: int = 2025, time_zone: str = "America/Sao_Paulo"
) -> DataFrame:
    """The report with the order's year read in Brazil's official time zone (unordered)."""
    orders, payments = _both(spark, tables_dir)
    return report.balanced_declined_legitimate_report(orders, payments, year=year, time_zone=time_zone, ordered=False)


DECLINED_LEGITIMATE_REPORT_LOCAL_TIME_SQL = PAYMENT_OUTCOME_REPORT_SQL_TEMPLATE.format(
    start="TIMESTAMPTZ '2025-01-01 03:00:00+00'",
    end="TIMESTAMPTZ '2026-01-01 03:00:00+00'",
    approved="false",
    is_fraud="false",
)


def _unordered_report(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    orders, payments = _both(spark, tables_dir)
    return report.balanced_declined_legitimate_report(orders, payments, year=year, ordered=False)


def report_row_count(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Number of report rows, repeats counted.  The sort is skipped: it cannot change a count."""
    return aggregates.report_row_count(_unordered_report(spark, tables_dir, year))


REPORT_ROW_COUNT_SQL = f"SELECT count(*) AS report_rows FROM ({DECLINED_LEGITIMATE_REPORT_ROWS_SQL})"


def report_summary(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Rows, exact distinct orders and rows lacking state, method or total."""
    return aggregates.report_summary(_unordered_report(spark, tables_dir, year))


REPORT_SUMMARY_SQL = (
    "SELECT count(*) AS report_rows, count(DISTINCT order_id) AS distinct_orders,"
    " count(*) FILTER (WHERE state IS NULL) AS null_state_rows,"
    " count(*) FILTER (WHERE payment_method IS NULL) AS null_method_rows,"
    " count(*) FILTER (WHERE total_amount IS NULL) AS null_total_rows"
    f" FROM ({DECLINED_LEGITIMATE_REPORT_ROWS_SQL})"
)


def report_distinct_orders_by_state(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Per state: exact report rows and an estimate (within 5%) of distinct orders."""
    return aggregates.distinct_orders_by_state(_unordered_report(spark, tables_dir, year))


def report_sorted(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """The report in its full order, each row numbered by ``position`` (needs a checkpoint folder)."""
    orders, payments = _both(spark, tables_dir)
    hot = report.report_hot_keys(orders, payments, year=year)
    return report.numbered_report(orders, payments, year=year, hot_keys=hot)


REPORT_SORTED_SQL = (
    f"SELECT row_number() OVER (ORDER BY {REPORT_ORDER_SQL}) AS position,"
    " order_id, state, payment_method, total_amount, created_at"
    f" FROM ({DECLINED_LEGITIMATE_REPORT_ROWS_SQL})"
)


def report_preview(spark: SparkSession, tables_dir: str, year: int = 2025, n: int = 20) -> DataFrame:
    """The first ``n`` report rows in full report order, numbered by ``position``."""
    return ordering.top_in_order(_unordered_report(spark, tables_dir, year), REPORT_SORT_KEYS, n=n)


REPORT_PREVIEW_SQL = f"SELECT * FROM ({REPORT_SORTED_SQL}) WHERE position <= 20"


def retry_storm_orders(spark: SparkSession, tables_dir: str, min_attempts: int = 10) -> DataFrame:
    """Orders with at least ``min_attempts`` payment attempts and how the attempts ended."""
    return aggregates.retry_storms(tables.payment_records(spark, tables_dir), min_attempts)


RETRY_STORM_ORDERS_SQL = (
    "SELECT order_id, count(*) AS attempts, count(*) FILTER (WHERE approved) AS approved,"
    " count(*) FILTER (WHERE NOT approved) AS declined,"
    " count(*) FILTER (WHERE NOT approved AND NOT fraud_check.is_fraud) AS declined_legitimate,"
    " count(*) FILTER (WHERE approved IS NULL) AS unknown_status,"
    " count(*) / (SELECT count(*) FROM payment_records WHERE order_id IS NOT NULL) AS share_of_attempts"
    " FROM payment_records WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 10"
)


# The per-year backfill: every year at once, the year counted in UTC.
DECLINED_LEGITIMATE_REPORT_BY_YEAR_SQL = (
    "SELECT CAST(year(o.created_at AT TIME ZONE 'UTC') AS INTEGER) AS report_year,"
    " o.order_id, o.state, p.payment_method, "
    + ORDER_TOTAL_SQL.format(price="o.unit_price", qty="o.quantity")
    + " AS total_amount, o.created_at"
    " FROM order_records o JOIN payment_records p ON o.order_id = p.order_id"
    " WHERE o.created_at IS NOT NULL AND p.approved = false AND p.fraud_check.is_fraud = false"
)

# A stored 2025 report inspected: its first 20 rows in report order with the row count.
REPORT_INSPECTION_SQL = (
    "SELECT *, (SELECT count(*) FROM (" + DECLINED_LEGITIMATE_REPORT_ROWS_SQL + ")) AS total_rows"
    " FROM (" + REPORT_PREVIEW_SQL + ")"
)


def declined_legitimate_report_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declined-but-legitimate rows of every year, tagged with ``report_year`` (unwritten)."""
    orders, payments = _both(spark, tables_dir)
    hot = report.report_hot_keys(orders, payments, year=None)
    return report.declined_legitimate_report_by_year(orders, payments, hot_keys=hot)


def declined_legitimate_rate_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month and payment method: share of assessed attempts declined although legitimate.

    An order stored more than once counts in the month of its earliest creation
    time, so each attempt counts once.
    """
    orders, payments = _both(spark, tables_dir)
    o = orders.where(orders.order_id.isNotNull()).groupBy("order_id").agg(F.min("created_at").alias("created_at"))
    p = payments.where(payments.order_id.isNotNull()).select("order_id", "payment_method", "approved", "fraud_check")
    hot = skew.find_hot_keys(o.select("order_id"), p.select("order_id"), "order_id")
    return aggregates.declined_legitimate_rate(skew.salted_inner_join(o, p, "order_id", hot))


DECLINED_LEGITIMATE_RATE_BY_METHOD_SQL = (
    "SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS order_month, p.payment_method,"
    " count(*) FILTER (WHERE p.approved IS NOT NULL AND p.fraud_check.is_fraud IS NOT NULL) AS assessed_attempts,"
    " count(*) FILTER (WHERE p.approved IS NOT NULL AND p.fraud_check.is_fraud IS NOT NULL"
    " AND NOT p.approved AND NOT p.fraud_check.is_fraud) AS declined_legitimate,"
    " CASE WHEN count(*) FILTER (WHERE p.approved IS NOT NULL AND p.fraud_check.is_fraud IS NOT NULL) > 0"
    " THEN count(*) FILTER (WHERE p.approved IS NOT NULL AND p.fraud_check.is_fraud IS NOT NULL"
    " AND NOT p.approved AND NOT p.fraud_check.is_fraud)"
    " / count(*) FILTER (WHERE p.approved IS NOT NULL AND p.fraud_check.is_fraud IS NOT NULL) END AS rate"
    " FROM (SELECT order_id, min(created_at) AS created_at FROM order_records GROUP BY order_id) o"
    " JOIN payment_records p ON o.order_id = p.order_id WHERE o.created_at IS NOT NULL GROUP BY 1, 2"
)
