from collections import Counter

from pyspark.sql import functions as F

from orderlens.operators.skew import HotKeys, find_hot_keys, salted_inner_join, salted_join
from orderlens.plans import table_reports


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _sides(spark):
    left = [("hotL", i) for i in range(400)] + [(f"k{i % 50}", i) for i in range(200)] + [("hotR", -1), (None, 0)]
    right = [("hotR", f"p{i}") for i in range(900)] + [(f"k{i % 70}", f"q{i}") for i in range(300)]
    right += [("hotL", "x"), ("hotL", "y"), (None, "z")]
    return (
        spark.createDataFrame(left, "order_id string, a int").repartition(5),
        spark.createDataFrame(right, "order_id string, b string").repartition(5),
    )


def test_find_hot_keys_on_both_sides(spark):
    left, right = _sides(spark)
    hot = find_hot_keys(left, right, "order_id", max_rows_per_task=150, fraction=1.0)
    assert hot.right == {"hotR": 6} and hot.left == {"hotL": 3}
    assert not find_hot_keys(left, right, "order_id", max_rows_per_task=10_000, fraction=1.0)


def test_semi_and_anti_joins_look_for_hot_keys_on_the_left_only(spark):
    left, right = _sides(spark)
    for how in ("left_semi", "left_anti"):
        hot = find_hot_keys(left, right, F.upper("order_id"), max_rows_per_task=150, fraction=1.0, how=how)
        assert hot == HotKeys(left={"HOTL": 3})
        # Spark knows that this side is short and broadcasts it.
        short = spark.range(3).select(F.col("id").cast("string").alias("order_id"))
        assert not find_hot_keys(left, short, "order_id", max_rows_per_task=150, fraction=1.0, how=how)


def test_salted_join_gives_the_plain_join(spark):
    left, right = _sides(spark)
    hot = find_hot_keys(left, right, "order_id", max_rows_per_task=150, fraction=1.0)
    salted = salted_inner_join(left, right, "order_id", hot)
    assert _bag(salted) == _bag(left.join(right, "order_id"))
    # The hot right key is spread over several tasks of a shuffle join.
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        tasks = (
            salted.where(F.col("order_id") == "hotR")
            .withColumn("p", F.spark_partition_id())
            .select("p")
            .distinct()
            .count()
        )
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert tasks > 1
    assert _bag(salted_inner_join(left, right, "order_id", HotKeys())) == _bag(left.join(right, "order_id"))


def test_report_tables_find_the_retry_storm(spark, data_dir):
    from orderlens import tables
    from orderlens.plans.report import declined_legitimate_report, report_hot_keys

    d = str(data_dir / "sf0.01")
    orders, payments = tables.order_records(spark, d), tables.payment_records(spark, d)
    hot = report_hot_keys(orders, payments, max_rows_per_task=200, fraction=1.0)
    assert len(hot.right) == 1 and not hot.left
    balanced = declined_legitimate_report(orders, payments, hot_keys=hot)
    assert "_salt" in balanced._jdf.queryExecution().analyzed().toString()
    assert _bag(balanced) == _bag(table_reports.declined_legitimate_report(spark, d))


def test_salted_semi_and_anti_joins(spark):
    left, right = _sides(spark)
    hot = find_hot_keys(left, right, "order_id", max_rows_per_task=150, fraction=1.0)
    for how in ("left_semi", "left_anti"):
        assert _bag(salted_join(left, right, "order_id", hot, how)) == _bag(left.join(right, "order_id", how))


def test_upsert_with_hot_stored_order(spark):
    from orderlens.plans import feeds
    from tests.fixtures import orders_df, ts

    stored = [("H", "P", 1.0, 1, ts("2025-01-01 00:00:00"), "SP", 1)] * 300 + [("K", "P", 1.0, 2, ts("2025-01-01 00:00:00"), "SP", 1)] * 3
    store = orders_df(spark, stored).repartition(4)
    feed = spark.createDataFrame(
        [("f", 2, ts("2026-01-02 00:00:00"), "K", "P", 1.0, 9, ts("2025-05-01 00:00:00"), "SP", 1)],
        "file_name string, line_no bigint, arrived_at timestamp, order_id string, product string, unit_price float,"
        " quantity bigint, created_at timestamp, state string, customer_id bigint",
    )
    hot = find_hot_keys(store.select("order_id"), feed.select("order_id"), "order_id", max_rows_per_task=100, fraction=1.0)
    assert hot.left == {"H": 3}
    merged = feeds.upsert_orders(store, feed, hot_keys=hot)
    assert _bag(merged.select("order_id", "quantity")) == Counter({("H", 1): 300, ("K", 9): 1})


def test_salted_join_equals_plain_join_on_random_layouts(spark):
    import random

    rnd = random.Random(29)
    for trial in range(4):
        keys = [f"k{i}" for i in range(rnd.randint(3, 30))] + [None]
        left = [(rnd.choice(keys), i) for i in range(rnd.randint(50, 400))]
        right = [(rnd.choice(keys[:5]) if rnd.random() < 0.5 else rnd.choice(keys), f"r{i}") for i in range(rnd.randint(50, 600))]
        ldf = spark.createDataFrame(left, "order_id string, a int").repartition(3)
        rdf = spark.createDataFrame(right, "order_id string, b string").repartition(4)
        hot = find_hot_keys(ldf, rdf, "order_id", max_rows_per_task=rnd.choice([5, 20, 60]), fraction=1.0)
        for how in ("inner", "left_semi", "left_anti"):
            assert _bag(salted_join(ldf, rdf, "order_id", hot, how)) == _bag(ldf.join(rdf, "order_id", how)), (trial, how)


def test_salted_plan_broadcasts_the_bucket_table(spark):
    left, right = _sides(spark)
    hot = find_hot_keys(left, right, "order_id", max_rows_per_task=150, fraction=1.0)
    plan = salted_inner_join(left, right, "order_id", hot)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") >= 2
    assert "_hot_key" in plan and "_salt" in plan


def test_key_hot_on_both_sides_is_split_on_both(spark):
    left = spark.range(300).selectExpr("'storm' as order_id", "id as a")
    right = spark.range(300).selectExpr("'storm' as order_id", "id as b")
    hot = find_hot_keys(left, right, "order_id", max_rows_per_task=100, fraction=1.0)
    assert hot.left == hot.right == {"storm": 3}
    joined = salted_join(left, right, "order_id", hot)
    assert joined.count() == joined.distinct().count() == 90_000
