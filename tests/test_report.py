import itertools

import pytest
from pyspark.sql import functions as F

from orderlens.operators import (
    declined_legitimate_payments,
    orders_in_year,
    orders_join_payments,
    payments_by_fraud_verdict,
    payments_by_status,
)
from orderlens.plans.report import (
    declined_legitimate_report,
    declined_legitimate_report_by_year,
    payment_outcome_report,
)
from tests.fixtures import (
    EDGE_ORDERS,
    EDGE_PAYMENTS,
    EDGE_REPORT_2025,
    orders_df,
    payments_df,
)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_edge_report_in_order(spark):
    report = declined_legitimate_report(orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS))
    assert _rows(report) == EDGE_REPORT_2025
    schema = {f.name: f.dataType.simpleString() for f in report.schema.fields}
    assert schema == {
        "order_id": "string",
        "state": "string",
        "payment_method": "string",
        "total_amount": "double",
        "created_at": "timestamp",
    }


def test_every_status_and_verdict_combination(spark):
    orders, payments = orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS)
    for approved, is_fraud in itertools.product([False, True], repeat=2):
        got = sorted(_rows(payment_outcome_report(orders, payments, 2025, approved, is_fraud, ordered=False)), key=repr)
        want = sorted(
            [
                (o[0], o[5], p[1], None if o[2] is None else round(o[2] * o[3] + 1e-9, 2), o[4].replace(tzinfo=None))
                for o in EDGE_ORDERS
                for p in EDGE_PAYMENTS
                if o[0] is not None
                and o[0] == p[0]
                and 2025 == o[4].year
                and p[3] is approved
                and p[4] is not None
                and p[4][0] is is_fraud
            ],
            key=repr,
        )
        got_keys = [(g[0], g[1], g[2], g[4]) for g in got]
        assert got_keys == [(w[0], w[1], w[2], w[4]) for w in want]


def test_year_without_rows_is_empty(spark):
    report = declined_legitimate_report(orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS), year=1999)
    assert report.count() == 0


def test_filters_three_valued(spark):
    payments = payments_df(spark, EDGE_PAYMENTS)
    assert payments_by_status(payments, False).count() == 14
    assert payments_by_status(payments, True).count() == 1
    assert payments_by_fraud_verdict(payments, False).count() == 13
    assert payments_by_fraud_verdict(payments, True).count() == 1
    assert declined_legitimate_payments(payments).count() == 11
    orders = orders_df(spark, EDGE_ORDERS)
    assert orders_in_year(orders, 2025).count() == 8


def test_join_multiplies_repeats(spark):
    orders = orders_df(spark, EDGE_ORDERS + [EDGE_ORDERS[0]])
    payments = payments_df(spark, EDGE_PAYMENTS)
    joined = orders_join_payments(orders, payments)
    assert joined.where(F.col("order_id") == "E01").count() == 6
    assert joined.where(F.col("order_id").isNull()).count() == 0
    assert joined.where(F.col("order_id") == "E06").count() == 0


def test_report_by_year(spark):
    got = declined_legitimate_report_by_year(orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS))
    years = {r.report_year: r.n for r in got.groupBy("report_year").agg(F.count("*").alias("n")).collect()}
    assert years == {2025: 7, 2024: 1, 2026: 1}


def test_local_time_moves_year_boundaries(spark):
    orders = orders_df(spark, EDGE_ORDERS)
    payments = payments_df(spark, EDGE_PAYMENTS)
    local = declined_legitimate_report(orders, payments, time_zone="America/Sao_Paulo", ordered=False)
    ids = sorted(r.order_id for r in local.collect())
    # E01 (2025-01-01T00:00Z) is still 2024 in Sao Paulo; E04 (2026-01-01T00:00Z) is 2025 there.
    assert ids == ["E02", "E04", "E07", "E08", "E09"]


@pytest.fixture()
def parquet_tables(spark, tmp_dir):
    orders_df(spark, EDGE_ORDERS).write.parquet(f"{tmp_dir}/o")
    payments_df(spark, EDGE_PAYMENTS).write.parquet(f"{tmp_dir}/p")
    return spark.read.parquet(f"{tmp_dir}/o"), spark.read.parquet(f"{tmp_dir}/p")


def test_plan_pushes_filters_and_prunes_columns(spark, parquet_tables):
    orders, payments = parquet_tables
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    report = declined_legitimate_report(orders, payments)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "Not(EqualTo(approved,true))" in plan
    assert "Not(EqualTo(fraud_check.is_fraud,true))" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the needed columns are read, nested fields included.
    assert "ReadSchema: struct<order_id:string,unit_price:float,quantity:bigint,created_at:timestamp,state:string>" in plan
    assert "ReadSchema: struct<order_id:string,payment_method:string,approved:boolean,fraud_check:struct<is_fraud:boolean>>" in plan


def test_building_the_report_runs_no_job(spark, parquet_tables):
    orders, payments = parquet_tables
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    declined_legitimate_report(orders, payments)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_report_same_with_ansi_off_and_another_session_zone(spark):
    orders, payments = orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS)
    previous = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        report = declined_legitimate_report(orders, payments).select(
            "order_id", "state", "payment_method", "total_amount", F.unix_micros("created_at").alias("t")
        )
        rows = _rows(report)
        types = [f.dataType.simpleString() for f in report.schema.fields]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    epoch = EDGE_REPORT_2025[0][4].__class__(1970, 1, 1)
    want = [r[:4] + (int((r[4] - epoch).total_seconds() * 1_000_000),) for r in EDGE_REPORT_2025]
    assert rows == want
    assert types == ["string", "string", "string", "double", "bigint"]


def test_empty_report_aggregates_and_numbering(spark, tmp_dir):
    from orderlens.operators import number_in_order, report_row_count, report_summary, top_in_order
    from orderlens.plans.inspection import inspect_report
    from orderlens.schemas import REPORT_SORT_KEYS
    from orderlens.sources.files import write_report

    empty = declined_legitimate_report(orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS), year=1990)
    assert _rows(report_row_count(empty)) == [(0,)]
    assert _rows(report_summary(empty)) == [(0, 0, 0, 0, 0)]
    assert number_in_order(empty, REPORT_SORT_KEYS).count() == 0
    assert top_in_order(empty, REPORT_SORT_KEYS).count() == 0
    write_report(empty, f"{tmp_dir}/empty")
    assert inspect_report(spark, f"{tmp_dir}/empty").count() == 0
