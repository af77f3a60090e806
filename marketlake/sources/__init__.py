"""Sources and sinks: landing tables, CSV scans and the layered Parquet store."""

from marketlake.sources.landing import (
    LANDING_TABLES,
    csv_scan_raw,
    landing_path,
    read_all_landing,
    read_landing,
    with_lineage,
)
from marketlake.sources.warehouse import Warehouse, missing_sources

__all__ = [
    "LANDING_TABLES",
    "Warehouse",
    "csv_scan_raw",
    "landing_path",
    "missing_sources",
    "read_all_landing",
    "read_landing",
    "with_lineage",
]
