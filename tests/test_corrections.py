"""Report corrections against a plain comparison of the reports before and after."""

from collections import Counter

import pytest

from orderlens import tables
from orderlens.plans import feeds
from orderlens.plans.corrections import report_corrections, report_corrections_after_feed
from orderlens.plans.report import declined_legitimate_report_by_year
from orderlens.schemas import PAYMENT_COLUMNS
from tests.oracle import normalized

COLUMNS = ["report_year", "order_id", "state", "payment_method", "total_amount", "created_at"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_are_the_difference_of_the_reports(spark, data_dir, folder):
    tables_dir = str(data_dir / folder)
    orders, payments = tables.order_records(spark, tables_dir), tables.payment_records(spark, tables_dir)
    new_orders = feeds.upsert_orders(orders, feeds.parse_order_lines(tables.order_feed_lines(spark, tables_dir)))
    arrived = feeds.parse_payment_lines(tables.payment_feed_lines(spark, tables_dir))
    new_payments = payments.select(*PAYMENT_COLUMNS).unionByName(arrived.select(*PAYMENT_COLUMNS))

    def report(o, p):
        return Counter(normalized(declined_legitimate_report_by_year(o, p).select(*COLUMNS).collect()))

    before, after = report(orders, payments), report(new_orders, new_payments)
    want = {(*row, before[row], after[row]) for row in before | after if before[row] != after[row]}
    got = normalized(report_corrections_after_feed(spark, tables_dir).collect())
    assert len(got) == len(want) and set(got) == want and want
    assert report_corrections(new_orders, new_payments, new_orders, new_payments).isEmpty()
