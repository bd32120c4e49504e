import gzip
import os
from datetime import datetime

from pyspark.sql import functions as F

from orderlens.plans.feeds import parse_order_lines, parse_payment_lines
from orderlens.plans.inspection import inspect_report
from orderlens.plans.job import run_report_job
from orderlens.plans.report import declined_legitimate_report
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sources.files import read_orders, read_payments, read_report, write_report
from tests.fixtures import EDGE_ORDERS, EDGE_PAYMENTS, orders_df, payments_df

HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"


def _write(path, lines, gz):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


# Order file lines made up for the test, including deliberately malformed ones.
ORDER_LINES_A = [
    HEADER,
    "k1;NOTEBOOK;1500.00;2;2025-03-15T10:00:00;SP;1",
    "",
    'k2;"SOFA; KIT 2";10.5;1;2025-03-15 10:00:00;rj;2',
    " k3;X;1234,50;2.0;2025-03-15;XX;3",
    "k4;Y;1.5;1;2025-02-30T10:00:00;SP",
    "k5;Z;2.5;3;2025-12-31T23:59:59.999999Z;SP;5;extra",
    ";W;1;1;;;",
]
# A file without a header: its first line is taken as the header anyway.
ORDER_LINES_B = [
    "k9;FIRST;1;1;2025-01-01;SP;9",
    "k6;V;3.25;4;2025-03-15T10:00:00.5Z;MG;6",
]


def test_read_orders_permissive_positional(spark, tmp_dir):
    _write(f"{tmp_dir}/orders/a.csv.gz", ORDER_LINES_A, gz=True)
    _write(f"{tmp_dir}/orders/b.csv", ORDER_LINES_B, gz=False)
    got = {r.order_id: r for r in read_orders(spark, f"{tmp_dir}/orders").collect()}
    assert set(got) == {"k1", "k2", " k3", "k4", "k5", None, "k6"}
    assert got["k2"].product == "SOFA; KIT 2" and got["k2"].state == "rj"
    assert got[" k3"].unit_price is None and got[" k3"].quantity is None and got[" k3"].state == "XX"
    assert got["k4"].created_at is None and got["k4"].customer_id is None
    assert got["k5"].created_at == datetime(2026, 1, 1, 0, 16, 38, 999000) and got["k5"].customer_id == 5
    assert got["k6"].created_at == datetime(2025, 3, 15, 10, 0, 0, 5000)
    assert got[None].unit_price == 1.0 and got[None].created_at is None and got[None].state is None


def _lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, datetime(2026, 1, 1), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string")


def test_order_lines_parse_like_the_file_reader(spark, tmp_dir, data_dir):
    feed = spark.read.parquet(str(data_dir / "odd" / "order_feed_lines.parquet"))
    files = {}
    for r in feed.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, lines in files.items():
        _write(f"{tmp_dir}/{name}", lines, gz=name.endswith(".gz"))
    from_files = read_orders(spark, f"{tmp_dir}/orders").collect()
    from_lines = parse_order_lines(feed).drop("file_name", "line_no", "arrived_at").collect()
    key = lambda r: repr(tuple(r))
    assert sorted(from_files, key=key) == sorted(from_lines, key=key)


# Payment lines made up for the test, including a deliberately broken one.
PAYMENT_LINES = [
    '{"id_pedido": "p1", "forma_pagamento": "CARD", "valor_pagamento": 10.5, "status": false, '
    '"avaliacao_fraude": {"fraude": false, "score": 0.25}, "canal": "app"}',
    '{"id_pedido": 123, "forma_pagamento": "SLIP", "valor_pagamento": "12.5", "status": "false", '
    '"avaliacao_fraude": {"fraude": 0, "score": 0.5}}',
    '{"id_pedido": "p3", "Status": false, "avaliacao_fraude": null}',
    '{"id_pedido": "p4", "status": true',
    '[{"id_pedido": "a1", "status": false}, {"id_pedido": "a2", "status": true}]',
    "",
    '{"id_pedido":"p5","forma_pagamento":"WALLET","valor_pagamento":1,"status":false,"avaliacao_fraude":{"score":1}}',
    '{"id_pedido": "p6", "valor_pagamento": "NaN", "avaliacao_fraude": {"score": "Infinity"}}',
]


def test_read_payments_by_exact_name_and_permissive(spark, tmp_dir):
    _write(f"{tmp_dir}/payments/a.json.gz", PAYMENT_LINES[:4], gz=True)
    _write(f"{tmp_dir}/payments/b.json", PAYMENT_LINES[4:], gz=False)
    rows = read_payments(spark, f"{tmp_dir}/payments").collect()
    got = {r.order_id: r for r in rows}
    assert len(rows) == 8
    assert got["p6"].amount is None and got["p6"].fraud_check.score is None
    assert got["p1"].fraud_check.is_fraud is False and got["p1"].amount == 10.5
    assert got["123"].amount is None and got["123"].approved is None
    assert got["123"].fraud_check.is_fraud is None and got["123"].fraud_check.score == 0.5
    assert got["p3"].approved is None and got["p3"].fraud_check is None
    assert got[None].payment_method is None and got[None].fraud_check is None
    assert got["a1"].approved is False and got["a2"].approved is True
    assert got["p5"].fraud_check.is_fraud is None and got["p5"].fraud_check.score == 1.0
    # The line parser gives the same rows.
    from_lines = parse_payment_lines(_lines_df(spark, {"x": PAYMENT_LINES})).drop("file_name", "line_no", "arrived_at")
    key = lambda r: repr(tuple(r))
    assert sorted(from_lines.collect(), key=key) == sorted(rows, key=key)


def test_overwrite_keeps_only_the_last_report(spark, tmp_dir):
    orders, payments = orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS)
    out = f"{tmp_dir}/report"
    assert write_report(declined_legitimate_report(orders, payments, year=2024), out) == 1
    assert write_report(declined_legitimate_report(orders, payments, year=2025), out) == 7
    stored = read_report(spark, out)
    assert stored.columns == REPORT_COLUMNS
    assert sorted(r.order_id for r in stored.collect()) == ["E01", "E01", "E01", "E02", "E07", "E08", "E09"]
    assert stored.where(F.col("order_id") == "E02").first().created_at == datetime(2025, 12, 31, 23, 59, 59, 999999)


def test_empty_report_still_writes_schema(spark, tmp_dir):
    orders, payments = orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS)
    out = f"{tmp_dir}/empty"
    assert write_report(declined_legitimate_report(orders, payments, year=1990), out) == 0
    stored = read_report(spark, out)
    assert stored.count() == 0 and stored.columns == REPORT_COLUMNS


def test_inspect_report_preview_and_count(spark, tmp_dir):
    orders, payments = orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS)
    out = f"{tmp_dir}/inspect"
    write_report(declined_legitimate_report(orders, payments), out)
    rows = inspect_report(spark, out, n=3).collect()
    assert [(r.position, r.order_id, r.total_rows) for r in rows] == [(1, "E07", 7), (2, "E08", 7), (3, "E01", 7)]


def test_job_rerun_leaves_one_report(spark, tmp_dir):
    _write(f"{tmp_dir}/in/orders/a.csv", ORDER_LINES_A, gz=False)
    _write(f"{tmp_dir}/in/payments/a.json", ['{"id_pedido": "k1", "forma_pagamento": "CARD", "status": false, '
                                             '"avaliacao_fraude": {"fraude": false}}'] * 2, gz=False)
    out = f"{tmp_dir}/out"
    first = run_report_job(spark, f"{tmp_dir}/in/orders", f"{tmp_dir}/in/payments", out)
    second = run_report_job(spark, f"{tmp_dir}/in/orders", f"{tmp_dir}/in/payments", out)
    assert first == second == 2
    assert read_report(spark, out).count() == 2


def test_written_part_files_in_name_order_keep_report_order(spark, tmp_dir):
    import random

    rnd = random.Random(3)
    states = [None, "SP", "RJ", "MG", "sp", "XX"]
    orders = orders_df(
        spark,
        [
            (f"o{i}", "P", float(rnd.randint(1, 500)), rnd.randint(1, 3), datetime(2025, rnd.randint(1, 12), 1), rnd.choice(states), 1)
            for i in range(400)
        ],
    )
    payments = payments_df(
        spark,
        [(f"o{rnd.randint(0, 399)}", rnd.choice([None, "CARD", "SLIP"]), 1.0, False, (False, 0.1)) for _ in range(1500)],
    )
    out = f"{tmp_dir}/ordered"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_report(declined_legitimate_report(orders, payments), out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) > 1
    rows = []
    for p in parts:
        rows += read_report(spark, f"{out}/{p}").collect()

    def key(r):
        enc = lambda v: (0,) if v is None else (1, v.encode("utf-8"))
        return (enc(r.state), enc(r.payment_method), r.created_at, enc(r.order_id), r.total_amount)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_report_by_year_writes_one_folder_per_year(spark, tmp_dir):
    from orderlens.plans.report import declined_legitimate_report_by_year
    from orderlens.sources.files import read_report_by_year, write_report_by_year

    out = f"{tmp_dir}/by_year"
    write_report_by_year(
        declined_legitimate_report_by_year(orders_df(spark, EDGE_ORDERS), payments_df(spark, EDGE_PAYMENTS)), out
    )
    folders = sorted(p for p in os.listdir(out) if p.startswith("report_year="))
    assert folders == ["report_year=2024", "report_year=2025", "report_year=2026"]
    stored = read_report_by_year(spark, out)
    assert stored.schema["report_year"].dataType.simpleString() == "int"
    assert stored.count() == 9


def test_split_plain_order_file_keeps_every_row(spark, tmp_dir):
    n = 60000
    lines = [HEADER] + [f"k{i};P;1.5;{i % 7};2025-03-15 10:00:00;SP;{i}" for i in range(n)]
    _write(f"{tmp_dir}/big/orders.csv", lines, gz=False)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        df = read_orders(spark, f"{tmp_dir}/big")
        assert df.rdd.getNumPartitions() > 1
        rows = df.select("order_id", "customer_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == n
    assert sorted(r.customer_id for r in rows) == list(range(n))


def test_split_plain_payment_file_keeps_every_row(spark, tmp_dir):
    n = 40000
    lines = [f'{{"id_pedido": "p{i}", "forma_pagamento": "CARD", "valor_pagamento": {i}, "status": false}}' for i in range(n)]
    _write(f"{tmp_dir}/bigp/payments.json", lines, gz=False)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        df = read_payments(spark, f"{tmp_dir}/bigp")
        assert df.rdd.getNumPartitions() > 1
        amounts = sorted(int(r.amount) for r in df.select("amount").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert amounts == list(range(n))
