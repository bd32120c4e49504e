"""The order store and the order history: parts that a merge leaves alone, and histories against a plain version."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from orderlens.plans import feeds, order_store
from orderlens.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderlens.streaming.order_history import create_order_history, read_order_history
from tests.fixtures import orders_df, ts

HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"
START = datetime(2026, 1, 1)


def _order(order_id, quantity):
    return (order_id, "P", 1.5, quantity, ts("2025-05-01 00:00:00"), "SP", 1)


def _lines(spark, rows):
    rows = [("f", i, START, line) for i, line in enumerate([HEADER, *rows])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string")


def _files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("part=*/*.parquet")}


def test_merge_rewrites_only_the_parts_it_touches(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    rows = [_order(f"o{i}", i) for i in range(200)] * 2 + [_order(None, 7)]
    order_store.create_order_store(orders_df(spark, rows), store, 8)
    before = _files(store)
    assert order_store.merge_order_lines(spark, store, _lines(spark, ["o3;P;1.5;99;2025-05-01;SP;1"])) == 1
    added = _files(store).keys() - before.keys()
    assert {p.split("/part=")[1].split("/")[0] for p in added} == {added.copy().pop().split("/part=")[1].split("/")[0]}
    assert {p: t for p, t in _files(store).items() if p in before} == before
    want = Counter({(f"o{i}", i): 2 for i in range(200) if i != 3} | {("o3", 99): 1, (None, 7): 1})
    assert Counter((r.order_id, r.quantity) for r in order_store.read_order_store(spark, store).collect()) == want
    asked = spark.createDataFrame([("o3",)], "order_id string")
    some = order_store.read_order_store(spark, store, asked)
    assert some.where("order_id = 'o3'").count() == 1 and some.count() < 200


def test_stopped_merge_is_not_read(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    order_store.create_order_store(orders_df(spark, [_order("a", 1), _order("b", 1)]), store, 4)
    lines = _lines(spark, ["a;P;1.5;2;2025-05-01;SP;1"])
    order_store.merge_order_lines(spark, store, lines)
    [mark] = Path(store).glob("merge-00000001-*/_SUCCESS")
    mark.unlink()  # as if the merge had stopped halfway
    assert {(r.order_id, r.quantity) for r in order_store.read_order_store(spark, store).collect()} == {("a", 1), ("b", 1)}
    order_store.merge_order_lines(spark, store, lines)
    assert {(r.order_id, r.quantity) for r in order_store.read_order_store(spark, store).collect()} == {("a", 2), ("b", 1)}
    assert order_store.merge_order_lines(spark, store, lines.limit(0)) == 0


def test_empty_store_can_be_read_and_filled(spark, tmp_dir):
    order_store.create_order_store(orders_df(spark, []), tmp_dir + "/store", 4)
    assert order_store.read_order_store(spark, tmp_dir + "/store").collect() == []
    order_store.merge_order_lines(spark, tmp_dir + "/store", _lines(spark, ["a;P;1.5;2;2025-05-01;SP;1"]))
    assert order_store.read_order_store(spark, tmp_dir + "/store").count() == 1


def plain_history(stored, files):
    """``files``: (arrived_at, name, [(order_id, quantity)]), quantities standing for all other columns."""
    last = defaultdict(dict)
    for arrived, _, rows in sorted(files, key=lambda f: f[:2]):
        for order_id, quantity in rows:
            if order_id:
                last[order_id][arrived] = quantity
    result = Counter()
    starts = {}
    for order_id, rows in last.items():
        versions = []
        for arrived, quantity in sorted(rows.items()):
            if not versions or versions[-1][1] != quantity:
                versions.append((arrived, quantity))
        starts[order_id] = versions[0][0]
        for (begin, quantity), end in zip(versions, [*(v[0] for v in versions[1:]), None]):
            result[order_id, quantity, begin, end] += 1
    for order_id, quantity in stored:
        result[order_id, quantity, None, starts.get(order_id)] += 1
    return result


def test_batch_merged_before_a_stop_is_not_merged_again(spark, tmp_dir):
    from orderlens.streaming.order_history import _batch_merger

    create_order_history(orders_df(spark, [_order("a", 1)]), f"{tmp_dir}/history", 4)
    rows = [(*_order("a", 2), "f", START, 0)]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)
    batch = spark.createDataFrame(rows, f"{columns}, source_file string, arrived_at timestamp, block long")
    for _ in range(2):
        _batch_merger(f"{tmp_dir}/history", None)(batch, 0)
    assert len(list(Path(f"{tmp_dir}/history").glob("merge-*"))) == 2
    assert read_order_history(spark, f"{tmp_dir}/history").count() == 2


def test_current_versions_are_the_merged_store(spark, data_dir):
    from orderlens import tables
    from orderlens.streaming.order_history import _HISTORY_SCHEMA, HISTORY_COLUMNS, merge_versions
    from pyspark.sql import functions as F

    folder = str(data_dir / "odd")
    orders, arrived = tables.order_records(spark, folder), feeds.parse_order_lines(tables.order_feed_lines(spark, folder))
    stored = orders.select(*ORDER_COLUMNS, *(F.lit(None).cast(f.dataType).alias(f.name) for f in _HISTORY_SCHEMA.fields[len(ORDER_COLUMNS) :]))
    placed = arrived.withColumns({"source_file": F.col("file_name"), "block": F.lit(0), "row": F.col("line_no")}).where("order_id is not null")
    current = merge_versions(stored, placed).select(*HISTORY_COLUMNS).where("valid_to is null").select(*ORDER_COLUMNS)
    merged = feeds.upsert_orders(orders, arrived)
    assert merged.exceptAll(current).isEmpty() and current.exceptAll(merged).isEmpty()
