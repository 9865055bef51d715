"""Sources: the landing folder of CSV exports and the warehouse's Parquet tables."""

from kassenwerk.sources.csv_files import scan_csv_as_text
from kassenwerk.sources.tables import WarehouseInputs, read_table, reader_view

__all__ = ["WarehouseInputs", "read_table", "reader_view", "scan_csv_as_text"]
