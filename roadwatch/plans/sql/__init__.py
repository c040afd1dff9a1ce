"""DuckDB statements that state what each batch query returns, over tables registered as views.

Each ``NAME.sql`` file is a brute-force statement of one query's result,
written directly from the query's definition (for example a ``lag`` over
each whole vehicle) rather than from the distributed plan, so comparing the
two checks the plan.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The statement of query ``name``."""
    return (_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
