"""Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

``ledger.sql`` defines the analysis ledger as a set of CTEs; a query file that
reads ``ledger`` gets them prepended by :func:`load`. Parameters are the job
defaults (``as_of`` 2025-12-31 23:59:59, 30 remaining days).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in ("ledger",))


def load(name: str) -> str:
    """The complete SQL of one job. A file whose first line is ``-- reads: ledger`` continues the
    ledger's WITH list: it holds further ``, name AS (...)`` CTEs, if any, then the final SELECT."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.startswith("-- reads: ledger"):
        return "WITH " + (_HERE / "ledger.sql").read_text().strip() + "\n" + body
    return body
