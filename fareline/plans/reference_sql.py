"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes one job's result from the warehouse's
tables, registered as views under their own names; ``{other}`` inserts another
file's query. The test suite runs them in DuckDB and compares the rows with the
Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z][a-z_]*)\}", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
