"""Load the SQL specifications: DuckDB ``.sql`` files that define each query's expected result.

They favor simplicity over scalability, so that they provide an independent check on the Spark
jobs. A spec can select from another spec by name and can use the macros below.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TRIM_SQL = r"regexp_replace(<x>, '^[[:space:]]+|[[:space:]]+$', '', 'g')"
_REMOVE_WHITESPACE_SQL = r"regexp_replace(<x>, '[[:space:]]', '', 'g')"
_MACROS = {
    "strip_space": _TRIM_SQL,
    "read_number": rf"""CASE WHEN regexp_full_match({_TRIM_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({_TRIM_SQL} AS DOUBLE)) THEN TRY_CAST({_TRIM_SQL} AS DOUBLE) END""",
    "read_date": rf"""CASE WHEN regexp_full_match({_TRIM_SQL}, '\d\d\d\d-\d\d-\d\d')
        AND {_TRIM_SQL} >= '0001' THEN TRY_CAST({_TRIM_SQL} AS DATE) END""",
    "read_time": rf"""CASE WHEN regexp_full_match({_TRIM_SQL},
        '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        AND {_TRIM_SQL} >= '0001'
        THEN TRY_CAST(regexp_replace({_TRIM_SQL}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - coalesce(
            TRY_CAST(ltrim(regexp_extract({_TRIM_SQL}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
            INTERVAL 0 SECOND) END""",
    "normal_phone": rf"""CASE WHEN starts_with({_REMOVE_WHITESPACE_SQL}, '00') THEN '+' || substr({_REMOVE_WHITESPACE_SQL}, 3, 20)
        WHEN starts_with({_REMOVE_WHITESPACE_SQL}, '+') THEN {_REMOVE_WHITESPACE_SQL} ELSE '+' || {_REMOVE_WHITESPACE_SQL} END""",
    "valid_phone": r"regexp_full_match(<x>, '\+\d{10,15}')",
}


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _load_sql_sources()


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_sources()[name])
    dependencies = [
        spec
        for table in referenced_tables
        if has_spec(table)
        for spec in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_spec_sql(name: str) -> str:
    """Build a single SQL statement over the source tables. Its timestamps are timezone-naive UTC."""
    ctes = ",\n".join(
        f"{spec} AS (\n{_load_sql_sources()[spec]}\n)"
        for spec in _resolve_dependencies(name)
    )
    expanded_ctes = re.sub(
        rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)",
        lambda match: f"({_MACROS[match[1]].replace('<x>', match[2])})",
        ctes,
    )
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"
