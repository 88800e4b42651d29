"""Reference SQL definitions for validating job results against another engine.

Each ``sql`` directory in the package contains DuckDB queries named after the job or intermediate
result they define. The queries favour clarity over speed and read the raw input tables by name.
A query can reference any other query by name, or ``<table>_typed`` for an input table after type
coercion.
"""

import re
from functools import cache
from pathlib import Path

from shelftally.functions.cells import BARCODE, INT, MONEY, TAX_ID, TEXT
from shelftally.sources import schemas

# Scalar macros, invoked in queries as @name(column).
_SQL_MACROS = {
    "strip": r"regexp_replace(#, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')",
    "number_text": (
        r"CASE WHEN regexp_full_match(@strip(#), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        "THEN @strip(#) END"
    ),
    "number": "coalesce(try_cast(@number_text(#) AS DOUBLE), "
    "CASE WHEN @number_text(#) IS NOT NULL THEN 'inf'::DOUBLE END)",
    "read_int": (
        "CASE WHEN regexp_matches(#, '[eE]') OR abs(@number(#)) < 1 "
        "THEN try_cast(trunc(@number(#)) AS BIGINT) "
        "ELSE try_cast(split_part(@number_text(#), '.', 1) AS BIGINT) END"
    ),
    "read_money": "CASE WHEN abs(@number(#)) < 1e16 THEN round_even(@number(#) * 100, 0) / 100 END",
    "digits": r"regexp_full_match(#, '\d+')",
    "month_label": "(# // 12 * 100 + # % 12 + 1)",
    TEXT: "#",
    INT: "coalesce(@read_int(#), 0)",
    MONEY: "(coalesce(@read_money(#), 0) + 0)",
    TAX_ID: r"CASE WHEN regexp_full_match(#, '\d{1,13}') THEN lpad(#, 14, '0') ELSE # END",
    BARCODE: "CASE WHEN @digits(#) THEN coalesce(nullif(ltrim(#, '0'), ''), '0') ELSE # END",
}
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(([\w.]+)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _build_typed_input_sql(spec: schemas.TableSpec) -> str:
    typed_columns = [
        f"@{cell_type}({name}) AS {name}" for name, cell_type in spec.cells.items()
    ]
    return f"SELECT {', '.join([*spec.provenance, *typed_columns])} FROM {spec.name}"


@cache
def _load_queries() -> dict[str, str]:
    specs = [
        value
        for value in vars(schemas).values()
        if isinstance(value, schemas.TableSpec)
    ]
    sql_files = Path(__file__).parent.glob("**/sql/*.sql")
    return {
        **{f"{spec.name}_typed": _build_typed_input_sql(spec) for spec in specs},
        **{file.stem: file.read_text(encoding="utf-8") for file in sql_files},
    }


def _resolve_dependencies(name: str) -> dict[str, None]:
    """Return the transitive dependencies of query ``name`` in topological order."""
    dependencies: dict[str, None] = {}
    for table_name in _TABLE_REFERENCE_PATTERN.findall(_load_queries()[name]):
        if table_name in _load_queries():
            dependencies |= {**_resolve_dependencies(table_name), table_name: None}
    return dependencies


def has_sql_definition(name: str) -> bool:
    """Return whether the job or intermediate result ``name`` has a SQL definition."""
    return name in _load_queries()


def build_sql_definition(name: str) -> str:
    """Build a self-contained DuckDB query for the job or intermediate result ``name``."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_queries()[cte]}\n)"
        for cte in [*_resolve_dependencies(name), name]
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    while _MACRO_CALL_PATTERN.search(sql):
        sql = _MACRO_CALL_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]].replace("#", match[2]), sql
        )
    return sql
