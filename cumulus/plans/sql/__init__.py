"""Reference SQL stating what some jobs return.

Each ``<job>.sql`` file beside this module is a DuckDB query over the input
tables registered as views under their own names (``series_confirmed``,
``location_lookup``, ``test_reports`` and so on).  The tests run each one and
compare it with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
