"""Sources and sinks: source tables, stage tables and CSV logs."""

from tracemill.sources.csv_io import read_log_csv, write_log_csv
from tracemill.sources.ed_tables import SCHEMAS, EDSource, read_source_csv, read_table
from tracemill.sources.stages import checkpoint_dir, materialized, save_stage, stage_path

__all__ = [
    "SCHEMAS",
    "EDSource",
    "checkpoint_dir",
    "materialized",
    "read_log_csv",
    "read_source_csv",
    "read_table",
    "save_stage",
    "stage_path",
    "write_log_csv",
]
