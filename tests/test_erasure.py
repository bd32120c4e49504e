"""Erasure of buyers, compared with a plain version and repeated after a stop."""

import os
from collections import Counter
from pathlib import Path

import pytest

from orderlens import tables
from orderlens.plans.erasure import (
    erase_buyers,
    erase_order_lines,
    erase_order_rows,
    erase_payment_lines,
    erase_payment_rows,
    erased_orders,
    sized,
)
from orderlens.plans.feeds import read_store, typed_order_lines
from orderlens.plans.table_reports import declined_legitimate_report_by_year
from orderlens.functions.feed_lines import payment_line_records
from orderlens.session import setting
from orderlens.sources.files import write_report_by_year
from tests.fixtures import orders_df, payments_df

NAMES = ["order_records", "payment_records", "order_feed_lines", "payment_feed_lines"]


def _key(order_id):
    key = (order_id or "").strip(" ")
    key = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in key)
    return key if key.strip() else None


def _bag(rows):
    return Counter(map(repr, rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables_equal_a_plain_version(spark, data_dir, tmp_dir, folder):
    source = str(data_dir / folder)
    write_report_by_year(declined_legitimate_report_by_year(spark, source), f"{tmp_dir}/reports")
    counts = {r.store: (r.rows_before, r.rows_erased) for r in erase_buyers(spark, source, f"{tmp_dir}/reports", f"{tmp_dir}/new", [1000]).collect()}

    rows = {name: tables.read_table(spark, source, name).collect() for name in NAMES}
    read = {(r.file_name, r.line_no): r for r in typed_order_lines(tables.order_feed_lines(spark, source)).collect()}
    paid = tables.payment_feed_lines(spark, source).select("file_name", "line_no", payment_line_records("line").alias("r")).collect()
    paid = {(r.file_name, r.line_no): [_key(p.id_pedido) for p in r.r if p] for r in paid}
    gone = {_key(r.order_id) for r in [*rows["order_records"], *read.values()] if r.customer_id == 1000} - {None}

    def stays(name, r):
        if name == "order_feed_lines":
            r = read[r.file_name, r.line_no]
        if name == "payment_feed_lines":
            return not gone & {*map(_key, r.line.split('"')[1:-1]), *paid[r.file_name, r.line_no]}
        return _key(r.order_id) not in gone and getattr(r, "customer_id", None) != 1000

    for name in NAMES:
        left = [r for r in rows[name] if stays(name, r)]
        assert counts[name] == (len(rows[name]), len(rows[name]) - len(left))
        assert _bag(read_store(spark, f"{tmp_dir}/new/{name}").collect()) == _bag(left)
    assert all(erased for _, erased in counts.values())
    reports = [r for r in spark.read.parquet(f"{tmp_dir}/reports").collect() if _key(r.order_id) not in gone]
    assert _bag(read_store(spark, f"{tmp_dir}/new/reports").collect()) == _bag(reports)


def test_a_stopped_run_is_completed_and_another_erases_nothing(spark, data_dir, tmp_dir):
    source = str(data_dir / "sf0.001")
    write_report_by_year(declined_legitimate_report_by_year(spark, source), f"{tmp_dir}/reports")

    def erase(tables_dir, reports, target):
        return sorted(map(tuple, erase_buyers(spark, tables_dir, reports, target, [1000]).collect()))

    first = erase(source, f"{tmp_dir}/reports", f"{tmp_dir}/new")
    # As if the run had stopped while it wrote the payments.
    (mark,) = Path(tmp_dir).glob("new/payment_records/load-*/_SUCCESS")
    os.rename(mark, f"{tmp_dir}/moved")
    assert erase(source, f"{tmp_dir}/reports", f"{tmp_dir}/new") == first
    os.mkdir(f"{tmp_dir}/tables")
    for name in NAMES:
        read_store(spark, f"{tmp_dir}/new/{name}").write.parquet(f"{tmp_dir}/tables/{name}.parquet")
    read_store(spark, f"{tmp_dir}/new/reports").write.parquet(f"{tmp_dir}/left")
    assert [erased for _, _, erased in erase(f"{tmp_dir}/tables", f"{tmp_dir}/left", f"{tmp_dir}/again")] == [0] * 4


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_odd_keys(spark, threshold):
    # Lines made up for the test, some deliberately broken.
    order_lines = ["A;P;1;1;2025-01-01;SP;7", " b ;P;1;1;2025-01-01;SP;8", " ;P;1;1;2025-01-01;SP;7", ";;;;;;7", "", "c;P", "É;P;1;1;;SP;7"]
    payment_lines = ['{"id_pedido": " a "}', '{"id_pedido": "A', '{"x": "B", "id', '{"id_pedido": "\\u0041"}', '{"id_pedido": " "}', "", '"', "A", '{"id_pedido": "é"}', '[{}, {"id_pedido": "b"}]']
    order_lines, payment_lines = (
        spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string") for lines in (order_lines, payment_lines)
    )
    orders = orders_df(spark, [("B", None, None, None, None, None, 7), (None, None, None, None, None, None, 7), ("c", None, None, None, None, None, None)])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold), sized(erased_orders(orders, order_lines, [7])) as erased:
        assert {r[0] for r in erased.collect()} == {"a", "b", "É"}
        assert sorted(r.line_no for r in erase_order_lines(order_lines, erased, [7]).collect()) == [4, 5]
        assert sorted(r.line_no for r in erase_payment_lines(payment_lines, erased).collect()) == [1, 4, 5, 6, 7, 8]
        assert [r.order_id for r in erase_order_rows(orders, erased, [7]).collect()] == ["c"]


def test_tables_are_not_shuffled_for_a_short_list_of_orders(spark):
    orders = orders_df(spark, [("a", None, None, None, None, None, 7), ("b", None, None, None, None, None, 8)])
    order_lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    payments = payments_df(spark, [("A ", "CARD", 1.0, True, None), ("b", "CARD", 1.0, True, None), (None, "CARD", 1.0, True, None)] * 2)
    with sized(erased_orders(orders, order_lines, [7])) as erased:
        left = erase_payment_rows(payments, erased)
        assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
        assert Counter(r.order_id for r in left.collect()) == {"b": 2, None: 2}
