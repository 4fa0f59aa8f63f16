"""Table schemas, readers and period-partitioned writers."""

from dimweave.sources.tables import SCHEMAS, read_table
from dimweave.sources.periods import (
    completed_periods,
    read_period,
    read_versions,
    run_resumable_backfill,
    write_periods,
    write_version,
)
from dimweave.sources.workspace import checkpoint_root, materialize, run_folder

__all__ = [
    "SCHEMAS",
    "checkpoint_root",
    "completed_periods",
    "materialize",
    "read_period",
    "read_table",
    "read_versions",
    "run_folder",
    "run_resumable_backfill",
    "write_periods",
    "write_version",
]
