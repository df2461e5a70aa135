"""Reference SQL for the lake's queries, for checking them against DuckDB.

Each ``sql/<query>.sql`` file holds the final SELECT of one query over the raw
tables (``credit_lines``, ``catalog_records``, ``catalog_pages``,
``genre_lists``).  They share the CTEs of ``sql/_base.sql``, which state the
trusted, wide, view and star stages once.  ``{mean:col}`` stands for the exact
mean the jobs compute (a fixed-point sum cast to double, divided by the count),
``{key:col}`` for an exact integer key that orders such means, and
``{genre_values}`` for the genre lookup's rows.
"""

from __future__ import annotations

import re
from importlib import resources

from lakemart.operators.stats import SUM_TYPE
from lakemart.schemas import GENRE_LOOKUP

_MEAN = re.compile(r"\{mean:(\w+)\}")
_KEY = re.compile(r"\{key:(\w+)\}")

# An exact ranking key for a mean, floor(mean * 10^19), from values scaled to integers by 10^6.
_KEY_SQL = ("(SUM(CAST(round({c} * 1000000) AS HUGEINT)) * CAST(10000000000000 AS HUGEINT) "
            "// COUNT({c}))")


def _expand(sql: str) -> str:
    sum_type = f"DECIMAL({SUM_TYPE.precision},{SUM_TYPE.scale})"
    sql = _MEAN.sub(lambda m: f"(CAST(SUM(CAST({m.group(1)} AS {sum_type})) AS DOUBLE) / COUNT({m.group(1)}))", sql)
    sql = _KEY.sub(lambda m: _KEY_SQL.format(c=m.group(1)), sql)
    values = ", ".join(f"({gid}, '{name}')" for gid, name in GENRE_LOOKUP)
    return sql.replace("{genre_values}", values)


def _read(name: str) -> str:
    return resources.files("lakemart.plans").joinpath("sql", name).read_text(encoding="utf-8")


# Queries whose shared stages run over derived inputs: prelude file and renamed raw tables.
_DERIVED_INPUTS = {
    "daily_run": ("_daily_inputs.sql", {"credit_lines": "day_credit_lines", "catalog_records": "day_catalog_records"}),
    "lake_to_dashboard": ("_response_inputs.sql", {"catalog_records": "page_catalog_records"}),
}


def statement(query: str) -> str:
    """The full DuckDB statement of one query: shared CTEs, then its SELECT."""
    if query in _DERIVED_INPUTS:
        prelude, sources = _DERIVED_INPUTS[query]
        return compose(_read(f"{query}.sql"), sources, _read(prelude))
    return compose(_read(f"{query}.sql"))


def compose(body: str, sources: dict[str, str] | None = None, prelude: str | None = None) -> str:
    """Prefix a final SELECT (or WITH ... SELECT) with the shared CTEs.

    ``prelude`` holds CTEs placed before the shared ones, and ``sources``
    renames the raw tables the shared CTEs read, so a statement can run them
    over inputs it derives in its prelude.
    """
    base = _read("_base.sql").strip()
    for table, replacement in (sources or {}).items():
        base = re.sub(rf"\bFROM {table}\b", f"FROM {replacement}", base)
    if prelude:
        base = prelude.strip() + ",\n" + base
    body = body.strip()
    if body.upper().startswith("WITH RECURSIVE "):
        body = "WITH RECURSIVE " + base + ",\n" + body[15:]
    elif body.upper().startswith("WITH "):
        body = "WITH " + base + ",\n" + body[5:]
    else:
        body = "WITH " + base + "\n" + body
    return _expand(body)


def oracle_statements() -> dict[str, str]:
    names = sorted(
        p.name[:-4]
        for p in resources.files("lakemart.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {name: statement(name) for name in names}
