"""Reference SQL of jobs whose result plain SQL can state.

Each ``operators/sql/<job>.sql`` file computes the job's result over the input
tables registered as views by name; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
