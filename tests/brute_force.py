"""Plain-Python statements of the feed checks, row by row, for comparison."""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime

_WRITTEN = re.compile(r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-](\d\d):(\d\d))?)?", re.ASCII)


def timestamp_accepted(text: str) -> bool:
    m = _WRITTEN.fullmatch(text)
    if not m:
        return False
    try:
        datetime.fromisoformat(f"{m[1]} {m[2] or '00:00:00'}")
    except ValueError:
        return False
    return m[3] is None or (int(m[3]) <= 18 and int(m[4]) <= 59)


def order_line_reason(line: str) -> str | None:
    fields = next(csv.reader([line], delimiter=";", quotechar='"'))
    if len(fields) != 7:
        return "field_count"
    key, _, price, qty, created, _, customer = fields
    if key.strip(" ") == "":
        return "missing_order_id"
    if price != "" and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", price):
        return "bad_unit_price"
    if qty != "" and not re.fullmatch(r"[+-]?[0-9]+", qty):
        return "bad_quantity"
    if created != "" and not timestamp_accepted(created):
        return "bad_created_at"
    if customer != "" and not re.fullmatch(r"[+-]?[0-9]+", customer):
        return "bad_customer_id"
    return None


def order_quarantine(rows):
    """rows: (file_name, line_no, line) -> {(file_name, line_no): reason}"""
    return {(f, n): order_line_reason(line) for f, n, line in rows if n > 1 and line}


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _object_ok(o: dict) -> bool:
    fraud = o.get("avaliacao_fraude")
    return (
        isinstance(o["id_pedido"], str)
        and (o.get("forma_pagamento") is None or isinstance(o.get("forma_pagamento"), str))
        and (o.get("valor_pagamento") is None or _number(o.get("valor_pagamento")))
        and (o.get("status") is None or isinstance(o.get("status"), bool))
        and (fraud is None or isinstance(fraud, dict))
        and (
            not isinstance(fraud, dict)
            or (
                (fraud.get("fraude") is None or isinstance(fraud.get("fraude"), bool))
                and (fraud.get("score") is None or _number(fraud.get("score")))
            )
        )
    )


def payment_line_reason(line: str) -> str | None:
    try:
        value = json.loads(line)
    except ValueError:
        return "not_json"
    if isinstance(value, dict):
        objects = [value]
    elif isinstance(value, list) and all(isinstance(x, dict) for x in value):
        objects = value
    else:
        return "not_object"
    if any(o.get("id_pedido") is None for o in objects):
        return "missing_order_id"
    if not all(_object_ok(o) for o in objects):
        return "bad_type"
    return None


def payment_quarantine(rows):
    return {(f, n): payment_line_reason(line) for f, n, line in rows if line}
