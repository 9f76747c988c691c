"""Readers: Parquet tables, JSON trees, delimited files and raw log lines."""

from martkit.sources.files import (
    read_table,
    scan_csv_folder,
    scan_csv_header,
    scan_csv_schema,
    scan_interval,
    scan_json_schema,
    scan_json_tree,
    scan_parquet,
)

__all__ = [
    "read_table",
    "scan_csv_folder",
    "scan_csv_header",
    "scan_csv_schema",
    "scan_interval",
    "scan_json_schema",
    "scan_json_tree",
    "scan_parquet",
]

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a source query returns, as shipped in ``sources/sql``."""
    return resources.files("martkit.sources").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
