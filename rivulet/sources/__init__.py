"""Readers for tables, files, databases, catalogs, sockets and topics."""

from rivulet.sources.tables import (
    CLICK_LOG_SCHEMA,
    DENY_LIST_SCHEMA,
    FEED_SCHEMA,
    GATEWAY_SCHEMA,
    LEDGER_SCHEMA,
    LINES_SCHEMA,
    read_table,
    stream_table,
)

__all__ = [
    "CLICK_LOG_SCHEMA",
    "DENY_LIST_SCHEMA",
    "FEED_SCHEMA",
    "GATEWAY_SCHEMA",
    "LEDGER_SCHEMA",
    "LINES_SCHEMA",
    "read_table",
    "stream_table",
]
