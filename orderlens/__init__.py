"""orderlens: order and payment analytics on Apache Spark.

The package builds reports over two tables of a web shop -- order lines and
payment attempts -- and the raw files they arrive in:

* ``functions``  column expressions (order totals, timestamp parsing, line checks)
* ``operators``  DataFrame -> DataFrame steps (filters, the order/payment join,
  report ordering and numbering, aggregates)
* ``sources``    file readers and writers with fixed schemas
* ``plans``      composed reports and batch jobs
* ``streaming``  Structured Streaming ingestion and the streaming report

Every function takes DataFrames (or paths) and returns a lazy DataFrame; only
the writers and the jobs run Spark actions.
"""

from orderlens.plans.report import (
    declined_legitimate_report,
    payment_outcome_report,
)

__all__ = ["declined_legitimate_report", "payment_outcome_report"]
