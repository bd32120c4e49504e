"""Fields found in payment lines, compared with a plain version that uses Python's JSON parser."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from orderlens import tables
from orderlens.plans.field_drift import field_drift, payment_feed_schema_drift

KNOWN = {
    "id_pedido": "string",
    "forma_pagamento": "string",
    "valor_pagamento": "number",
    "status": "boolean",
    "avaliacao_fraude": "object",
    "avaliacao_fraude.fraude": "boolean",
    "avaliacao_fraude.score": "number",
}
TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def _refuse(text):
    raise ValueError(text)


def _fields(payment, prefix=""):
    for name in KNOWN:
        outer, dot, key = name.rpartition(".")
        if outer + dot == prefix and key not in payment:
            yield name, "missing"
    for key, value in payment.items():
        yield prefix + key, TYPES[type(value)]
        if isinstance(value, dict):
            yield from _fields(value, f"{prefix}{key}.")


def _expected(lines):
    payments, files, first = Counter(), defaultdict(set), {}
    for r in lines:
        try:
            value = json.loads(r.line, parse_constant=_refuse)
        except ValueError:
            continue
        objects = value if isinstance(value, list) else [value]
        if not all(isinstance(o, dict) for o in objects):
            continue
        for found in (f for o in objects for f in _fields(o)):
            payments[found] += 1
            files[found].add(r.file_name)
            first[found] = min(first.get(found, r.arrived_at), r.arrived_at)

    def finding(name, kind):
        return "unknown_field" if name not in KNOWN else "expected" if kind in (KNOWN[name], "null", "missing") else "wrong_type"

    return sorted((*f, finding(*f), payments[f], len(files[f]), first[f]) for f in payments)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_lines_equal_a_plain_version(spark, data_dir, folder):
    got = payment_feed_schema_drift(spark, str(data_dir / folder)).collect()
    assert sorted(map(tuple, got)) == _expected(tables.payment_feed_lines(spark, str(data_dir / folder)).collect())


# Lines made up for the test, some deliberately broken.
LINES = [
    '{"id_pedido": "A", "Status": true, "avaliacao_fraude": {"fraude": 0, "modelo": {"nome": {"v": [{"x": 1}]}, "score": null}}}',
    '{"id_pedido": 12345678901234567890123456789012345678901234567890, "valor_pagamento": 1e3, "avaliacao_fraude": {}}',
    '[{"id_pedido": "B"}, {"status": "false", "avaliacao_fraude": null, "": 1, "a.b": [], "`c`": "\\u00e9"}]',
    ' {"outer": {"avaliacao_fraude": {}}} ',
    "[]",
    '[{"id_pedido": "C"}, 5]',
    "{}",
    "7",
    "null",
    "",
    "   ",
    '{"id_pedido": "D"',
    '{"id_pedido": "D"} x',
    '{"id_pedido": "D"},{"id_pedido": "E"}',
]


def test_made_up_lines_equal_a_plain_version(spark):
    rows = [(f"f{i % 3}", i, datetime(2026, 1, 1 + i % 3), line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp, line string")
    expected = _expected(lines.collect())
    assert ("avaliacao_fraude.modelo.nome.v", "array", "unknown_field", 1, 1, datetime(2026, 1, 1)) in expected
    assert sorted(map(tuple, field_drift(lines).collect())) == expected
    assert field_drift(lines.limit(0)).collect() == []
