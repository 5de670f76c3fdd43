"""Table scans and sinks."""

from riskframe.sources.tables import read_csv_table, read_table, table_path
from riskframe.sources.sinks import append_table, read_back, replace_table, stored

__all__ = ["read_table", "read_csv_table", "table_path", "replace_table", "append_table", "read_back", "stored"]
