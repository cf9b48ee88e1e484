"""DuckDB statements of what some jobs return, used as independent checks.

Each statement lives in a ``.sql`` file beside the job's module, in a
``sql`` folder, named after the job.  The statements read the lab tables
as views registered under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def oracle_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
