"""DuckDB SQL stating what several jobs return, used to test them on small tables.

Each file is named for the query it states and reads the tables as views registered under
their own names. The run date of the checks is the default one, 2025-12-31.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Query name -> SQL text, for every bundled statement."""
    return {p.stem: p.read_text() for p in sorted(FOLDER.glob("*.sql"))}
