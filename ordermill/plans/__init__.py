"""End-to-end jobs.  Each public job takes (spark, tables_dir, ...) and returns a DataFrame.

Some jobs have a reference statement of their result in plain SQL (DuckDB
dialect) over the intake tables registered under their own names: a
``<job>.sql`` file beside their code (plans or streaming), or a constant in ``lake_sql`` for the
lake and serving jobs; `reference_sql` returns it.  The tests compare each job
with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PACKAGE = _HERE.parent


def reference_sql(name: str) -> str | None:
    for path in _PACKAGE.rglob(f"{name}.sql"):
        return path.read_text()
    from ordermill.plans.lake_sql import STATEMENTS
    return STATEMENTS.get(name)


def reference_sql_names() -> list[str]:
    from ordermill.plans.lake_sql import STATEMENTS
    return sorted({p.stem for p in _PACKAGE.rglob("*.sql")} | set(STATEMENTS))
