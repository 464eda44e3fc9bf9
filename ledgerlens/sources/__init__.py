"""Reading raw bank tables, screening them into loaded tables, and storage."""

from ledgerlens.sources.loading import (
    BankTables,
    ScreenedTable,
    load_bank_tables,
    load_text_files,
    read_loaded_tables,
    reload_bank_dataset,
    screen_table,
)
from ledgerlens.sources.raw import RawTables, read_raw, read_raw_tables
from ledgerlens.sources.storage import replace_table, warehouse_path

__all__ = [
    "BankTables",
    "RawTables",
    "ScreenedTable",
    "load_bank_tables",
    "load_text_files",
    "read_loaded_tables",
    "read_raw",
    "read_raw_tables",
    "reload_bank_dataset",
    "replace_table",
    "screen_table",
    "warehouse_path",
]
