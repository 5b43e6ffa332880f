"""SQL statements of what several jobs return, for checking them on another engine.

Each job's statement lives in ``sql/<job>.sql`` as a final SELECT over the
shared steps of ``sql/warehouse_prelude.sql`` (numbered union, cleansing,
valid rows, dimensions and fact); a statement that needs steps of its own
starts with further ``, name AS (...)`` definitions.  The statements read the tables
``online_staged``, ``offline_staged``, ``online_feed`` and ``offline_feed``
and are written in the DuckDB dialect.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "warehouse_prelude"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The full statement of job ``name``: the shared steps, then its SELECT."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in prelude.splitlines() if not ln.startswith("--")]
    return "WITH " + "\n".join(lines).strip() + "\n" + body
