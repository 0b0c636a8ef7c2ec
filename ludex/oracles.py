"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``.sql`` file beside the plan modules computes one query from the raw tables,
registered as views under their table names.  Tests run them with DuckDB and compare
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _load() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    prelude = (SQL_DIR / "_prelude.sql").read_text() if (SQL_DIR / "_prelude.sql").exists() else ""
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.name.startswith("_"):
            continue
        out[f.stem] = prelude + f.read_text()
    return out


ORACLE_SQL = _load()
