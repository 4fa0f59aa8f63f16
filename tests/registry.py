"""The query functions of the library, by query name, for tests.

A query function takes ``(spark, root)`` and returns a DataFrame; table jobs
(``write_*``, ``store_*``, ``advance_*``) and helpers are left out.
"""

from __future__ import annotations

import inspect

from dimweave.plans import basketball, careers, films, request_log, streams, visitors, web, web_load

JOB_PREFIXES = ("write_", "store_", "advance_", "read_", "catch_up_", "add_", "merge_", "late_", "load_")


def query_functions() -> dict:
    out = {}
    for module in (web, web_load, request_log, visitors, films, basketball, careers, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            if name.startswith("_") or name.startswith(JOB_PREFIXES):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and name not in ("events", "devices", "credits", "keyed_credits",
                                                                  "game_details", "games", "player_seasons", "players"):
                out[name] = fn
    out["date_spine"] = web.date_spine_days
    out.pop("date_spine_days", None)
    return out
