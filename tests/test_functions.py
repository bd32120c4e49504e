import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.functions import order_total, parse_order_timestamp, utc_year, year_range_filter


def _totals(spark, rows):
    df = spark.createDataFrame(rows, "unit_price float, quantity bigint")
    return [r.t for r in df.select(order_total().alias("t")).collect()]


def test_order_total_rounds_the_float_price_half_away_from_zero(spark):
    got = _totals(
        spark,
        [(1.005, 1), (2.675, 1), (0.125, 1), (-0.125, 1), (99999.99, 7), (19.99, 3), (0.0, 5), (-3.5, 0)],
    )
    assert got == [1.0, 2.67, 0.13, -0.13, 699999.95, 59.97, 0.0, -0.0]


def test_order_total_null_and_nan(spark):
    got = _totals(spark, [(None, 2), (1.5, None), (float("nan"), 2)])
    assert got[0] is None and got[1] is None and math.isnan(got[2])


def test_order_total_type_is_double_with_and_without_ansi(spark):
    rows = [(99999.99, 7), (1.005, 1)]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            df = spark.createDataFrame(rows, "unit_price float, quantity bigint").select(order_total().alias("t"))
            assert df.schema["t"].dataType.simpleString() == "double"
            results.append([r.t for r in df.collect()])
        assert results[0] == results[1] == [699999.95, 1.0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


PARSE_CASES = [
    ("2026-01-01T00:00:00.1234567890Z", datetime(2026, 1, 15, 6, 56, 7, 890000)),
    ("2025-03-15T10:00:00", datetime(2025, 3, 15, 10, 0, 0)),
    ("2025-03-15 10:00:00", datetime(2025, 3, 15, 10, 0, 0)),
    ("2025-03-15", datetime(2025, 3, 15)),
    ("2025-03-15T10:00:00.123456", datetime(2025, 3, 15, 10, 0, 0, 123456)),
    ("2026-01-02T10:11:12-03:00", datetime(2026, 1, 2, 13, 11, 12)),
    ("2026-01-02T10:11:12Z", datetime(2026, 1, 2, 10, 11, 12)),
    ("2026-01-02 10:11:12.5Z", datetime(2026, 1, 2, 10, 11, 12, 500000)),
    # T, fraction and zone together: the fraction is whole milliseconds and dates roll over.
    ("2025-03-15T10:00:00.5Z", datetime(2025, 3, 15, 10, 0, 0, 5000)),
    ("2025-12-31T23:59:59.999999Z", datetime(2026, 1, 1, 0, 16, 38, 999000)),
    ("2025-02-30T10:00:00.000Z", datetime(2025, 3, 2, 10, 0, 0)),
    ("2026-01-02T10:11:12.123456-03:00", datetime(2026, 1, 2, 13, 13, 15, 456000)),
    ("2026", datetime(2026, 1, 1)),
    ("2026-3", datetime(2026, 3, 1)),
    ("2026-1-2 3", datetime(2026, 1, 2, 3)),
    ("2026-1-2T3:4", datetime(2026, 1, 2, 3, 4)),
    ("2026-01-02 10:11:12.1234567", datetime(2026, 1, 2, 10, 11, 12, 123456)),
    ("2026-01-02 10:11:12Z", datetime(2026, 1, 2, 10, 11, 12)),
    ("2026-01-02 10:11:12Zjunk", None),
    ("2026-01-02 10:11Z", None),
    ("2026-1-2T1:1:2.5Zjunk", datetime(2026, 1, 2, 1, 1, 2, 5000)),
    ("2026-02-30T10:11:12.500Z", datetime(2026, 3, 2, 10, 11, 12, 500000)),
    ("15/03/2025", None),
    ("02/01/2026 10:11", None),
    ("2025-02-30T10:00:00", None),
    ("2025-02-30", None),
    ("junk", None),
    ("sem data", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Sao_Paulo"])
def test_parse_order_timestamp(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
        # Compare as UTC micros so the check does not depend on the session zone.
        got = [r.m for r in df.select(F.unix_micros(parse_order_timestamp("t")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = datetime(1970, 1, 1)
    want = [None if e is None else int((e - epoch).total_seconds()) * 1_000_000 + e.microsecond for _, e in PARSE_CASES]
    assert got == want


def test_year_range_filter_bounds(spark):
    df = spark.createDataFrame(
        [
            ("2025-01-01T00:00:00Z",),
            ("2025-12-31T23:59:59.999999Z",),
            ("2024-12-31T23:59:59.999999Z",),
            ("2026-01-01T00:00:00Z",),
            (None,),
        ],
        "t string",
    ).select(F.col("t").cast("timestamp").alias("ts"))
    kept = df.where(year_range_filter("ts", 2025)).count()
    assert kept == 2
    local = df.where(year_range_filter("ts", 2025, "America/Sao_Paulo")).count()
    # In Sao Paulo (UTC-3) the first instant falls in 2024 and the year-boundary rows move.
    assert local == 2


def test_utc_year_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2026-01-01T01:00:00Z",), ("1970-01-01T00:00:00Z",)], "t string")
        got = [r.y for r in df.select(utc_year(F.col("t").cast("timestamp")).alias("y")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [2026, 1970]


def test_order_total_matches_shortest_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    import numpy as np

    rnd = random.Random(11)
    rows = []
    for _ in range(20000):
        price = rnd.choice([round(rnd.uniform(0, 20000), 2), rnd.uniform(-1e6, 1e6), rnd.choice([0.125, 1.005, 2.675]) * 10])
        rows.append((float(np.float32(price)), rnd.randint(0, 12)))
    got = [r.t for r in spark.createDataFrame(rows, "unit_price float, quantity bigint").select(order_total().alias("t")).collect()]
    want = [
        float(Decimal(repr(float(np.float32(p)) * q)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for p, q in rows
    ]
    assert got == want


def _generated_timestamp_texts(n=3000, seed=23):
    import random

    rnd = random.Random(seed)
    zones = ["Z", "-03:00", "+05:30", "+00:00", "-11:45"]
    out = []
    for _ in range(n):
        y = rnd.randint(1990, 2030)
        kind = rnd.random()
        if kind < 0.35:
            # T, fraction and zone: the lenient layout, with out-of-range fields.
            mo, d = rnd.randint(0, 14), rnd.randint(0, 35)
            h, mi, s = rnd.randint(0, 26), rnd.randint(0, 62), rnd.randint(0, 62)
            frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6)))
            out.append(f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}.{frac}{rnd.choice(zones)}")
        else:
            mo, d = rnd.randint(1, 13), rnd.randint(1, 31)
            h, mi, s = rnd.randint(0, 24), rnd.randint(0, 59), rnd.randint(0, 59)
            text = f"{y:04d}-{mo:02d}-{d:02d}"
            if rnd.random() < 0.8:
                text += rnd.choice("T ") + f"{h:02d}:{mi:02d}:{s:02d}"
                if rnd.random() < 0.4:
                    text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6)))
                if rnd.random() < 0.4:
                    text += rnd.choice(zones)
            out.append(text)
    return out


def test_parse_order_timestamp_agrees_with_spark_legacy_csv_parsing(spark, tmp_dir):
    """Spark's own legacy CSV timestamp reading is the independent statement of the layouts."""
    texts = _generated_timestamp_texts()
    path = f"{tmp_dir}/ts"
    spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).write.csv(path)
    ours = [
        r.m
        for r in spark.read.schema("t string").csv(path).select(F.unix_micros(parse_order_timestamp("t")).alias("m")).collect()
    ]
    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        legacy = [r.m for r in spark.read.schema("ts timestamp").csv(path).select(F.unix_micros("ts").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)
    diffs = [(t, a, b) for t, a, b in zip(texts, ours, legacy) if a != b]
    assert not diffs, diffs[:5]
