"""File sources and sinks with fixed schemas."""

from orderlens.sources.files import (
    read_orders,
    read_payments,
    read_report,
    write_report,
    write_report_by_year,
)

__all__ = ["read_orders", "read_payments", "read_report", "write_report", "write_report_by_year"]
