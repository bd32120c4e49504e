import random

from pyspark.sql import functions as F

from orderlens.operators.ordering import number_in_order, sort_report, top_in_order


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    states = [None, "SP", "XX", "rj", "É", "sp", " SP"]
    methods = [None, "CARD", "Card", "SLIP"]
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # A hot group: identical rows, a third of the data.
            rows.append(("hot", "SP", "CARD", 10.0))
        else:
            total = rnd.choice([None, float("nan"), rnd.uniform(-5, 5)])
            rows.append((f"o{rnd.randint(0, 50)}", rnd.choice(states), rnd.choice(methods), total))
    return spark.createDataFrame(rows, "order_id string, state string, payment_method string, total_amount double").repartition(7)


def _key(r):
    def part(v, kind):
        if v is None:
            return (0,)
        if kind == "s":
            return (1, v.encode("utf-8"))
        return (1, 1, 0) if v != v else (1, 0, v)

    return (part(r[1], "s"), part(r[2], "s"), part(r[0], "s"), part(r[3], "d"))


KEYS = ["state", "payment_method", "order_id", "total_amount"]


def _same(a, b):
    return all(
        (x == y) or (isinstance(x, float) and isinstance(y, float) and x != x and y != y) for x, y in zip(a, b)
    )


def test_number_in_order_matches_a_plain_sort(spark):
    df = _data(spark)
    got = number_in_order(df, KEYS, spread=None).collect()
    want = sorted((tuple(r) for r in df.collect()), key=_key)
    by_position = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_position] == list(range(1, len(want) + 1))
    assert all(_same(tuple(r)[1:], w) for r, w in zip(by_position, want))


def test_spread_splits_a_hot_group_across_sort_tasks(spark):
    df = _data(spark).withColumn("_spread", F.monotonically_increasing_id())
    sorted_df = sort_report(df, KEYS, spread="_spread")
    assert "_spread" not in sorted_df.columns
    # Keep the range partitions as planned (small test data would be coalesced into one).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = (
            sorted_df.withColumn("p", F.spark_partition_id())
            .where(F.col("order_id") == "hot")
            .groupBy("p")
            .count()
            .collect()
        )
        plain = (
            sort_report(df.drop("_spread"), KEYS)
            .withColumn("p", F.spark_partition_id())
            .where(F.col("order_id") == "hot")
            .groupBy("p")
            .count()
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(plain) == 1
    assert len(sizes) > 1
    rows = sorted_df.collect()
    assert [_key(r) for r in rows] == sorted(_key(r) for r in rows)


def test_top_in_order(spark):
    df = _data(spark)
    got = top_in_order(df, KEYS, n=20).collect()
    want = sorted((tuple(r) for r in df.collect()), key=_key)[:20]
    assert [r.position for r in got] == list(range(1, 21))
    assert all(_same(tuple(r)[1:], w) for r, w in zip(got, want))
