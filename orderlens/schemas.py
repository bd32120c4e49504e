"""Schemas of the order and payment files, the typed tables and the report.

Order files are positional ``;``-separated text, so the reader binds columns by
position and can use the typed names directly.  Payment files are JSON Lines,
which bind by key name, so they are read under their source key names and
renamed afterwards.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Typed order rows, in file column order.
ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("product", StringType()),
        StructField("unit_price", FloatType()),
        StructField("quantity", LongType()),
        StructField("created_at", TimestampType()),
        StructField("state", StringType()),
        StructField("customer_id", LongType()),
    ]
)
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

# What the CSV scanner is asked for: the creation time stays text so that it
# can be parsed by ``functions.timestamps.parse_order_timestamp``, which does
# not depend on the session's parser policy or time zone.
ORDER_FILE_SCHEMA = StructType(
    [
        StructField(f.name, StringType()) if f.name == "created_at" else f
        for f in ORDER_SCHEMA.fields
    ]
)

# Header line written at the top of every order file (source column names).
ORDER_FILE_HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"

FRAUD_CHECK_TYPE = StructType(
    [
        StructField("is_fraud", BooleanType()),
        StructField("score", FloatType()),
    ]
)

# Typed payment rows.
PAYMENT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("payment_method", StringType()),
        StructField("amount", FloatType()),
        StructField("approved", BooleanType()),
        StructField("fraud_check", FRAUD_CHECK_TYPE),
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]

# Payment files as they are written: JSON keys in the source language.
# Source key -> typed column: id_pedido -> order_id, forma_pagamento ->
# payment_method, valor_pagamento -> amount, status -> approved,
# avaliacao_fraude -> fraud_check (fraude -> is_fraud, score -> score).
PAYMENT_FILE_SCHEMA = StructType(
    [
        StructField("id_pedido", StringType()),
        StructField("forma_pagamento", StringType()),
        StructField("valor_pagamento", FloatType()),
        StructField("status", BooleanType()),
        StructField(
            "avaliacao_fraude",
            StructType(
                [
                    StructField("fraude", BooleanType()),
                    StructField("score", FloatType()),
                ]
            ),
        ),
    ]
)

# The report, in column order.
REPORT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("state", StringType()),
        StructField("payment_method", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("created_at", TimestampType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# Full, repeatable report order: the three business keys, then two tie-breakers.
REPORT_SORT_KEYS = ["state", "payment_method", "created_at", "order_id", "total_amount"]
