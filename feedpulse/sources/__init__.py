"""Readers for the event logs and the user and post tables, and the report-table sink."""

from feedpulse.sources.logs import (
    read_feed_actions,
    read_message_actions,
    read_posts,
    read_users,
    table_path,
)
from feedpulse.sources.sql import append_jdbc, sql_source
from feedpulse.sources.report_table import (
    ensure_report_table,
    read_report_table,
    scratch_dir,
    write_partitions,
)

__all__ = [
    "append_jdbc",
    "sql_source",
    "ensure_report_table",
    "read_feed_actions",
    "read_message_actions",
    "read_posts",
    "read_report_table",
    "read_users",
    "scratch_dir",
    "table_path",
    "write_partitions",
]
