"""Sources and sinks: declared-schema readers, table discovery, Parquet and CSV writers."""

from sellerlens.sources.sinks import read_csv, run_dir, shared_dir, write_csv, write_parquet
from sellerlens.sources.tables import (
    RawTables,
    TableLoadError,
    conform,
    find_tables,
    load_tables,
    read_csv_table,
    read_raw,
    table_name,
)

__all__ = [
    "RawTables",
    "TableLoadError",
    "conform",
    "find_tables",
    "load_tables",
    "read_csv_table",
    "read_csv",
    "read_raw",
    "run_dir",
    "shared_dir",
    "table_name",
    "write_csv",
    "write_parquet",
]
