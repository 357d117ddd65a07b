"""Readers and writers: Parquet tables, header CSV and JSON event files."""

from usagelens.sources.files import (
    cluster_table,
    compact_table,
    convert_json_to_csv,
    read_csv_table,
    read_events_json,
    write_csv,
    write_parquet,
    write_partitioned,
)
from usagelens.sources.tables import read_table, table_path

__all__ = [
    "cluster_table",
    "compact_table",
    "convert_json_to_csv",
    "read_csv_table",
    "read_events_json",
    "read_table",
    "table_path",
    "write_csv",
    "write_parquet",
    "write_partitioned",
]
