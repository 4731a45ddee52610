"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is written against the raw snapshot tables
(registered as views under their names) and runs on DuckDB.  They share the
catalogue-view CTEs of ``sql/catalogue_view.sql``.  The SQL is written
independently of the Spark plans (for example, movie documents as one flat
join with DISTINCT aggregation), so comparing the two checks the plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CATALOGUE = "catalogue_view"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_sql(name: str) -> str:
    """The full statement for query ``name``: catalogue CTEs, then its body."""
    view = _strip_comments((SQL_DIR / f"{CATALOGUE}.sql").read_text()).strip()
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {view},\n{body[4:].lstrip()}"
    return f"WITH {view}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {
        p.stem: oracle_sql(p.stem)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem != CATALOGUE
    }
