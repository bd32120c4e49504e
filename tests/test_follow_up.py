"""Follow-up reports against plain-Python versions over the stored tables."""

from collections import Counter, defaultdict

from orderlens.plans import feeds, follow_up


def test_lost_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    declined, paid = Counter(), set()
    for p in spark.read.parquet(f"{folder}/payment_records.parquet").collect():
        if p.approved:
            paid.add(p.order_id)
        elif p.approved is False and p.fraud_check is not None and p.fraud_check.is_fraud is False:
            declined[p.order_id] += 1
    orders = spark.read.parquet(f"{folder}/order_records.parquet").collect()
    want = {o.order_id for o in orders if o.created_at and o.created_at.year == 2025 and declined[o.order_id] and o.order_id not in paid}
    got = follow_up.lost_legitimate_orders(spark, folder).collect()
    assert {r.order_id for r in got} == want - {None} and len(set(map(repr, got))) == len(got)
    assert all(r.declined_attempts == declined[r.order_id] for r in got)


def test_late_arrivals(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    want = defaultdict(lambda: [0, 0])
    for r in feeds.parse_order_lines(spark.read.parquet(f"{folder}/order_feed_lines.parquet")).collect():
        if r.created_at:
            bands = [b for b in (7, 30, 90, 365) if (r.arrived_at - r.created_at).total_seconds() >= b * 86400]
            if bands:
                want[r.arrived_at.date(), bands[-1]][0] += 1
                want[r.arrived_at.date(), bands[-1]][1] += r.created_at.year < r.arrived_at.year
    got = {(r.arrival_day, r.delay_days_from): [r.late_lines, r.earlier_year_lines] for r in follow_up.order_feed_late_arrivals(spark, folder).collect()}
    assert got == dict(want) and got
