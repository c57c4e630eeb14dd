"""Reference SQL for the reports, in DuckDB's dialect.

Each ``sql/<report>.sql`` file states a report's result independently of the
Spark code, over the raw tables registered as views ``invoice_feed``,
``shopper_register`` and ``catalog_products``.  The shared first steps (the
line-item fact and its derived columns) are in ``sql/lines_cte.sql``; a
``{{other}}`` placeholder inlines another report's query as a subquery.
The test suite compares every report that has a file with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: _body(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "lines_cte")


def over_lines(body: str) -> str:
    """A query over the line-item views of ``lines_cte.sql`` made complete."""
    prefix = (SQL_DIR / "lines_cte.sql").read_text()
    return f"{prefix}\nSELECT * FROM (\n{body}\n)"


def reference_sql(name: str) -> str:
    """The complete DuckDB query of one report."""
    return over_lines(_body(name))
