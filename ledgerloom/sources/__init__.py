"""Sources and sinks: the staging scan, normalized tables, the table store, exports."""

from ledgerloom.sources.sinks import append_new_rows, export_csv, read_csv, refresh_report, register_view
from ledgerloom.sources.staging import SchemaMismatchError, check_schema, normalize_staging, scan_staging
from ledgerloom.sources.store import Run, TableStore
from ledgerloom.sources.tables import ProcurementTables, read_table, read_tables, table_path

__all__ = [
    "ProcurementTables",
    "Run",
    "append_new_rows",
    "SchemaMismatchError",
    "TableStore",
    "check_schema",
    "export_csv",
    "normalize_staging",
    "read_csv",
    "read_table",
    "read_tables",
    "refresh_report",
    "register_view",
    "scan_staging",
    "table_path",
]
