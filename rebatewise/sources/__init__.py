"""Readers for the operation's tables and the shared work folder."""

from rebatewise.sources.tables import SCHEMAS, read_table, table_path
from rebatewise.sources.storage import work_dir

__all__ = ["SCHEMAS", "read_table", "table_path", "work_dir"]
