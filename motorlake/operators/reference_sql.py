"""Reference SQL of the listing queries, in DuckDB's dialect.

Each ``sql/<query>.sql`` file states what a query returns over views named
after the stored tables.  Queries over clean listings name a relation
``clean_listings``; :func:`reference_sql` supplies it from
``sql/clean_listings.sql`` as a common table expression.  The files serve as
independent statements of the results, for testing.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if name != "clean_listings" and re.search(r"\bclean_listings\b", body):
        clean = (SQL_DIR / "clean_listings.sql").read_text()
        code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
        if re.match(r"\s*WITH\s", code, re.IGNORECASE):
            rest = re.sub(r"^\s*WITH\s", "", code, count=1, flags=re.IGNORECASE)
            return f"WITH clean_listings AS (\n{clean}\n),\n{rest}"
        return f"WITH clean_listings AS (\n{clean}\n)\n{code}"
    return body
