from pathlib import Path

import pytest

from orderlens.plans import outcomes
from tests.fixtures import orders_df, payments_df, ts
from tests.oracle import duckdb_over, duckdb_rows, spark_rows

CHECKED = [
    (outcomes.sales_outcome_overview, outcomes.SALES_OUTCOME_OVERVIEW_SQL),
    (outcomes.buyer_return_after_decline, outcomes.BUYER_RETURN_AFTER_DECLINE_SQL),
]


@pytest.mark.parametrize("query,sql", CHECKED, ids=["overview", "returns"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_sql(spark, data_dir, folder, query, sql):
    got, want = spark_rows(query(spark, str(data_dir / folder))), duckdb_rows(duckdb_over(data_dir / folder), sql)
    assert got == want and got


def test_returns_are_counted_to_the_microsecond(spark, tmp_dir):
    """Orders made up for the test: exactly 90 days later counts, a microsecond more does not, nor does the same instant."""
    def order(order_id, buyer, created):
        return (order_id, "P", 1.0, 1, ts(created), "SP", buyer)

    orders = [
        order("a", 1, "2025-01-01 00:00:00"), order("b", 1, "2025-04-01 00:00:00"),
        order("c", 2, "2025-01-01 00:00:00"), order("d", 2, "2025-04-01 00:00:00.000001"),
        order("e", 3, "2025-01-01 00:00:00"), order("f", 3, "2025-01-01 00:00:00"),
        order("g", 4, "2025-01-01 00:00:00"), order("g", 4, "2025-01-05 00:00:00"),
    ]
    orders_df(spark, orders).write.parquet(f"{tmp_dir}/order_records.parquet")
    payments_df(spark, [(i, "CARD", 1.0, True, None) for i in "aceg"]).write.parquet(f"{tmp_dir}/payment_records.parquet")
    [row] = outcomes.buyer_return_after_decline(spark, tmp_dir).collect()
    assert (row.outcome, row.orders, row.returned_orders, row.return_share) == ("paid", 4, 1, 0.25)


def test_returns_over_odd_rows_match_sql(spark, tmp_dir):
    """Rows made up for the test: missing keys and times, repeats, an order id of two buyers, and times before 1970."""
    orders = [
        ("a", 1, "1969-12-20"), ("b", 1, "1970-01-05"), ("c", 1, "1970-07-01"), ("c", 1, "1970-07-01"), ("c", 1, "1970-09-01"),
        ("d", 2, "2025-01-01"), ("d", 3, "2025-02-01"), ("e", 3, "2025-03-01"), ("f", 3, "2025-12-01"), ("g", 3, None),
        (None, 2, "2025-01-02"), ("h", None, "2025-01-03"), ("i", None, "2025-01-04"), ("j", 4, "2025-01-05"), ("k", 4, "2025-01-06"),
    ]
    attempts = [
        ("a", True, None), ("b", False, (False, 0.1)), ("b", False, (True, 0.9)), ("c", True, (True, 0.9)), ("c", False, (False, 0.1)),
        ("d", False, (False, 0.1)), ("e", None, (False, 0.1)), ("f", True, None), ("f", True, None), ("g", True, None), ("h", True, None),
        (None, True, None), ("j", False, None), ("j", False, (None, 0.1)), ("k", False, (False, None)), ("x", True, None),
    ]
    orders = [(i, "P", 1.0, 1, created and ts(f"{created} 00:00:00"), "SP", buyer) for i, buyer, created in orders]
    orders_df(spark, orders).write.parquet(f"{tmp_dir}/order_records.parquet")
    payments_df(spark, [(i, "CARD", 1.0, approved, check) for i, approved, check in attempts]).write.parquet(f"{tmp_dir}/payment_records.parquet")
    got = outcomes.buyer_return_after_decline(spark, tmp_dir)
    want = duckdb_rows(duckdb_over(Path(tmp_dir)), outcomes.BUYER_RETURN_AFTER_DECLINE_SQL)
    assert spark_rows(got) == want and len(want) == 6
    # Orders are joined with their attempts and with the periods; each further join would shuffle them again.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
