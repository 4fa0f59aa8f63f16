"""DuckDB statements that state what a query returns, one ``<query>.sql`` file each.

They are written independently of the Spark code, in plain SQL over the
input tables; the tests compare each Spark result with its statement's rows.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    """Map of query name to its SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
