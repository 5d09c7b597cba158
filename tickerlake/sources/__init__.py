"""Sources and sinks: landed tables, directory feeds, the typed store, CSV."""

from tickerlake.sources.directory import directory_scan, drop_test_issues, read_directory_files
from tickerlake.sources.export import read_csv, write_ranked_csv
from tickerlake.sources.landing import Landing, read_landed
from tickerlake.sources.store import MarketStore, read_catalog, widen_catalog

__all__ = [
    "Landing",
    "MarketStore",
    "directory_scan",
    "drop_test_issues",
    "read_catalog",
    "read_csv",
    "read_directory_files",
    "read_landed",
    "widen_catalog",
    "write_ranked_csv",
]
