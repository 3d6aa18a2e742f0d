"""Sources: typed Parquet tables and raw CSV lines."""

from registrar.sources.lines import read_source_lines, scan_csv_lines
from registrar.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_source_lines", "read_table", "scan_csv_lines", "table_path"]
