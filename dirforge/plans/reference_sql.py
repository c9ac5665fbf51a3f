"""SQL statements of what some jobs return, for checking them against DuckDB.

Each ``sql/<job>.sql`` file is one SELECT over the directory tables as views
named after the tables. Jobs whose result SQL cannot state exactly (HTML
parsing, link following, JSON files) have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its SQL text."""
    folder = resources.files("dirforge.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
