"""Expressions over raw lines of order and payment files.

Order lines are split with Spark's own CSV field parser (``from_csv``), so
quoting, padding and bad-field rules are those of the CSV file reader.  Payment
lines are parsed with ``from_json`` under the payment file schema, as the JSON
Lines reader does, and validated with the VARIANT functions, which tell a
missing key from a JSON null and a string from a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlens.functions.timestamps import is_real_instant
from orderlens.schemas import ORDER_FILE_SCHEMA, PAYMENT_FILE_SCHEMA

ORDER_FIELD_COUNT = 7
_ORDER_TEXT_FIELDS = ", ".join(f"f{i} STRING" for i in range(1, ORDER_FIELD_COUNT + 1))
_ORDER_TYPED_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_FILE_SCHEMA.fields)


def csv_parse_options(sep: str = ";") -> dict[str, str]:
    return {"sep": sep, "mode": "PERMISSIVE"}


def is_blank(line: str | Column) -> Column:
    """Lines the file readers skip: empty or made only of spaces and control characters."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^[\x00-\x20]*$")


def order_line_text_fields(line: str | Column, sep: str = ";") -> Column:
    """Struct ``f1``..``f7`` of the line's fields as text (NULL when empty or missing)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _ORDER_TEXT_FIELDS, csv_parse_options(sep))


def order_line_typed_fields(line: str | Column, sep: str = ";") -> Column:
    """Struct of the typed order fields, ``created_at`` still text."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _ORDER_TYPED_FIELDS, csv_parse_options(sep))


def order_field_count(line: str | Column, sep: str = ";") -> Column:
    """Number of fields: separators outside fully quoted fields, plus one."""
    c = F.col(line) if isinstance(line, str) else line
    s = _regex_literal(sep)
    unquoted = F.regexp_replace(c, rf'(^|{s})"(?:[^"]|"")*"(?={s}|$)', "$1")
    return F.size(F.split(unquoted, s, -1))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_WHOLE = r"^[+-]?[0-9]+$"


def order_line_rejection(line: str | Column, sep: str = ";", fields: str | Column | None = None) -> Column:
    """Reason an order data line is rejected, or NULL if it is well formed.

    Checks, first failure wins: ``field_count`` (not exactly seven fields),
    ``missing_order_id`` (first field empty or only spaces), ``bad_unit_price``
    (not a decimal number with '.' as separator), ``bad_quantity`` (not a whole
    number), ``bad_created_at`` (not a real instant written in full),
    ``bad_customer_id`` (not a whole number).  Empty fields other than the
    order id are allowed.

    ``fields`` may name a column already holding ``order_line_text_fields``:
    the checks refer to the fields several times, and Spark does not share a
    computation between the branches of a CASE, so a caller that splits the
    line once in its own column splits it once per row.
    """
    if fields is None:
        f = order_line_text_fields(line, sep)
    else:
        f = F.col(fields) if isinstance(fields, str) else fields
    f1, f3, f4, f5, f7 = (f.getField(f"f{i}") for i in (1, 3, 4, 5, 7))
    return (
        F.when(order_field_count(line, sep) != ORDER_FIELD_COUNT, F.lit("field_count"))
        .when(f1.isNull() | (F.trim(f1) == ""), F.lit("missing_order_id"))
        .when(f3.isNotNull() & ~f3.rlike(_DECIMAL), F.lit("bad_unit_price"))
        .when(f4.isNotNull() & ~f4.rlike(_WHOLE), F.lit("bad_quantity"))
        .when(f5.isNotNull() & ~is_real_instant(f5), F.lit("bad_created_at"))
        .when(f7.isNotNull() & ~f7.rlike(_WHOLE), F.lit("bad_customer_id"))
    )


_PAYMENT_ARRAY = ArrayType(PAYMENT_FILE_SCHEMA)


def payment_line_records(line: str | Column) -> Column:
    """Array of the payment records a JSON line holds, as the JSON Lines reader sees them.

    An object gives one record, an array of objects one per element, and a
    line that is not JSON one record with every field NULL.  Fields of the
    wrong JSON type are NULL; a numeric order id becomes its digits.
    """
    c = F.col(line) if isinstance(line, str) else line
    options = {"allowNonNumericNumbers": "false"}
    as_array = F.from_json(c, _PAYMENT_ARRAY, options)
    as_object = F.from_json(c, PAYMENT_FILE_SCHEMA, options)
    return F.coalesce(as_array, F.array(as_object))


def _type_of(v: Column, path: str) -> Column:
    # NULL when the key is missing; 'VOID' for a JSON null.
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _nullable(t: Column, ok: Column) -> Column:
    return t.isNull() | (t == "VOID") | ok


def _object_types_ok(o: Column) -> Column:
    id_t = _type_of(o, "$.id_pedido")
    method_t = _type_of(o, "$.forma_pagamento")
    amount_t = _type_of(o, "$.valor_pagamento")
    status_t = _type_of(o, "$.status")
    fraud_t = _type_of(o, "$.avaliacao_fraude")
    verdict_t = _type_of(o, "$.avaliacao_fraude.fraude")
    score_t = _type_of(o, "$.avaliacao_fraude.score")
    return (
        (id_t == "STRING")
        & _nullable(method_t, method_t == "STRING")
        & _nullable(amount_t, _is_number(amount_t))
        & _nullable(status_t, status_t == "BOOLEAN")
        & _nullable(fraud_t, fraud_t.startswith("OBJECT"))
        & _nullable(verdict_t, verdict_t == "BOOLEAN")
        & _nullable(score_t, _is_number(score_t))
    )


def _missing_id(o: Column) -> Column:
    id_value = F.variant_get(o, "$.id_pedido", "variant")
    return id_value.isNull() | F.is_variant_null(id_value)


def one_json_value(line: str | Column) -> Column:
    """The line as a VARIANT if it is one complete JSON value, else NULL.

    The JSON parser stops after the first value it finds.  The line is therefore
    read as the first element of an array that a marker ends, a digest that no
    line holds of itself: text after the value breaks the array, ends it before the
    marker or adds to its elements.  The session must allow
    repeated keys (``spark.sql.variant.allowDuplicateKeys``), which JSON does.
    """
    c = F.col(line) if isinstance(line, str) else line
    array = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), F.md5(c), F.lit('"]')))
    elements = F.try_variant_get(array, "$", "array<variant>")
    whole = (F.size(elements) == 2) & (F.try_variant_get(array, "$[1]", "string") == F.md5(c))
    return F.when(whole, F.get(elements, 0))


def payment_line_rejection(line: str | Column, parsed: str | Column | None = None) -> Column:
    """Reason a non-empty payment line is rejected, or NULL if it is well formed.

    Checks, first failure wins: ``not_json`` (not one complete JSON value),
    ``not_object`` (neither an object nor an array of objects),
    ``missing_order_id`` (an object lacks ``id_pedido`` or has it null),
    ``bad_type`` (in an object: ``id_pedido`` not a string, ``forma_pagamento``
    not a string, ``valor_pagamento`` not a number, ``status`` not a boolean,
    ``avaliacao_fraude`` not an object, or inside it ``fraude`` not a boolean
    or ``score`` not a number; JSON null is allowed except for the order id).
    Keys match by exact name; other keys are ignored.

    Object lines, nearly all of them, are checked directly; only array lines
    go through the per-element lambda functions.  ``parsed`` may name a column
    already holding ``one_json_value(line)``, so that each line is parsed once
    (Spark does not share a computation between the branches of a CASE).
    """
    c = F.col(line) if isinstance(line, str) else line
    if parsed is None:
        v = one_json_value(c)
    else:
        v = F.col(parsed) if isinstance(parsed, str) else parsed
    text = F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    is_object = text.startswith("{")
    is_array = text.startswith("[")
    elements = F.try_variant_get(v, "$", "array<variant>")
    array_reason = (
        F.when(~F.forall(elements, lambda o: F.schema_of_variant(o).startswith("OBJECT")), F.lit("not_object"))
        .when(F.exists(elements, _missing_id), F.lit("missing_order_id"))
        .when(F.exists(elements, lambda o: ~_object_types_ok(o)), F.lit("bad_type"))
    )
    object_reason = F.when(_missing_id(v), F.lit("missing_order_id")).when(~_object_types_ok(v), F.lit("bad_type"))
    return (
        F.when(v.isNull(), F.lit("not_json"))
        .when(is_object, object_reason)
        .when(is_array, array_reason)
        .otherwise(F.lit("not_object"))
    )
