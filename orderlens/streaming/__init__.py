"""Structured Streaming jobs over arriving order and payment files."""

from orderlens.streaming.decline_alerts import create_alert_state, read_alerts, start_unrecovered_decline_alerts
from orderlens.streaming.order_history import create_order_history, read_order_history, start_order_history
from orderlens.streaming.report_stream import read_streamed_report, start_declined_legitimate_report_stream

__all__ = [
    "create_alert_state",
    "create_order_history",
    "read_alerts",
    "read_order_history",
    "read_streamed_report",
    "start_declined_legitimate_report_stream",
    "start_order_history",
    "start_unrecovered_decline_alerts",
]
