"""Structured Streaming versions of the activity and deduplication jobs.

Each job reads a table folder as an unbounded file stream, keeps its
progress and state in a checkpoint, and writes to exactly-once sinks, so a
restart after a stop neither loses nor repeats rows.  No watermark is set:
rows may arrive arbitrarily late and must still count, so de-duplication and
aggregation state is kept for every key.
"""

from dimweave.streaming.jobs import (
    StreamRun,
    compact_host_datelists,
    dedupe_game_details,
    host_datelists,
    quarantine_event_times,
    read_host_datelists,
    user_browser_days,
)

__all__ = [
    "StreamRun",
    "compact_host_datelists",
    "dedupe_game_details",
    "host_datelists",
    "quarantine_event_times",
    "read_host_datelists",
    "user_browser_days",
]
