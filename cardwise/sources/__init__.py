"""Readers and writers: raw feed tables, delimited files, keyed snapshots and relational stores."""

from cardwise.sources.tables import FEED_TABLES, Tables, read_table
from cardwise.sources.files import feed_manifest_of, read_feed, read_feed_inferred, read_lookup
from cardwise.sources.store import Store, read_snapshot, upsert, write_snapshot
from cardwise.sources.relational import missing_rows, read_jdbc, write_jdbc

__all__ = [
    "FEED_TABLES",
    "Store",
    "Tables",
    "missing_rows",
    "feed_manifest_of",
    "read_feed",
    "read_feed_inferred",
    "read_jdbc",
    "read_lookup",
    "read_snapshot",
    "read_table",
    "upsert",
    "write_jdbc",
    "write_snapshot",
]
