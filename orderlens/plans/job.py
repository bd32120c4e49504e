"""The batch report job: order and payment files in, a Parquet report out.

Run it with ``spark-submit -m orderlens.plans.job`` or ``python -m
orderlens.plans.job`` and the arguments ``--orders``, ``--payments``,
``--output`` and optionally ``--year`` (default 2025), ``--approved`` and ``--fraud``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderlens.operators.filters import orders_in_year, payments_by_outcome
from orderlens.plans.report import payment_outcome_report, report_hot_keys
from orderlens.session import checkpoint_dir
from orderlens.sources.files import read_orders, read_payments, write_report


def run_report_job(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    output_path: str,
    year: int = 2025,
    sep: str = ";",
    approved: bool = False,
    is_fraud: bool = False,
) -> int:
    """Build the report of ``year`` from files: by default of declined but legitimate attempts.

    ``approved`` and ``is_fraud`` choose the payment status and fraud verdict.

    Reads the order CSV files and payment JSON Lines files with their fixed
    schemas, writes the sorted report to ``output_path`` as Parquet, replacing
    earlier output, and returns the number of rows written.  The rows that
    qualify are written once to the session's checkpoint folder; finding hot order
    ids and joining read that copy, so the files are parsed once.  A rerun after a
    stopped or failed run replaces whatever the folder holds with one full
    report.
    """
    orders = orders_in_year(read_orders(spark, orders_path, sep=sep), year).where("order_id is not null")
    orders = orders.select("order_id", "unit_price", "quantity", "created_at", "state").checkpoint()
    payments = payments_by_outcome(read_payments(spark, payments_path), approved, is_fraud).where("order_id is not null")
    payments = payments.select("order_id", "payment_method", "approved", "fraud_check").checkpoint()
    hot = report_hot_keys(orders, payments, year, approved, is_fraud)
    return write_report(payment_outcome_report(orders, payments, year, approved, is_fraud, hot_keys=hot), output_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--orders", required=True, help="folder of order CSV files")
    parser.add_argument("--payments", required=True, help="folder of payment JSON Lines files")
    parser.add_argument("--output", required=True, help="report folder (replaced)")
    parser.add_argument("--year", type=int, default=2025)
    parser.add_argument("--sep", default=";")
    parser.add_argument("--approved", action="store_true", help="report approved attempts instead of declined ones")
    parser.add_argument("--fraud", action="store_true", help="report attempts judged fraudulent instead of legitimate ones")
    parser.add_argument(
        "--checkpoint-dir", default=None, help="shared folder for checkpoints, when spark.checkpoint.dir is not set"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("declined-legitimate-report").config("spark.ui.enabled", "false").getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    checkpoint_dir(spark)
    try:
        rows = run_report_job(spark, args.orders, args.payments, args.output, args.year, args.sep, args.approved, args.fraud)
        print(f"wrote {rows} report rows to {args.output}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
