"""Reference SQL definitions, in DuckDB's dialect, used to validate job output.

Each definition lives in the ``sql`` directory of its job's package and reads the raw tables by
name. It may select from another definition by file name, and may use the macros below.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

from dealtally.functions.fields import MISSING_MARKERS, sql_list

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# @0, @1 and @2 are argument placeholders. Arguments must not contain parentheses or commas.
_SQL_MACROS = {
    "read_text": f"CASE WHEN @0 NOT IN {sql_list(MISSING_MARKERS)} THEN @0 END",
    "read_money": r"""TRY_CAST(regexp_extract(translate(@0, '$,', ''),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(18, 2))""",
    "read_day": r"""CAST(coalesce(
        try_strptime(regexp_extract(@0, '^ *(\d{4}-\d\d-\d\d)( *$|( +|T)\d)', 1), '%Y-%m-%d'),
        try_strptime(regexp_extract(regexp_replace(@0, '/(\d\d) *$', '/20\1'),
            '^ *(\d\d?/\d\d?/\d{4}) *$', 1), '%m/%d/%Y')) AS DATE)""",
    # DuckDB divides decimals as doubles, so round the ratio using integer arithmetic on cents.
    "rounded_ratio": """CAST(CAST(sign(@0) * sign(@1)
        * ((CAST(abs(@0) * 200 AS HUGEINT) * CAST(1e@2 AS HUGEINT) + CAST(abs(@1) * 100 AS HUGEINT))
            // nullif(CAST(abs(@1) * 200 AS HUGEINT), 0)) AS DECIMAL(28, 0))
        * CAST('1e-@2' AS DECIMAL(5, @2)) AS DECIMAL(28, @2))""",
}


def get_definition_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_SQL_FILES)


def get_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return expand_sql(f"SELECT * FROM {name}")


def expand_sql(query: str) -> str:
    """Return ``query`` with referenced definitions inlined as CTEs and macros expanded."""
    bodies, dependencies = {"result": query}, {}
    while pending := sorted(bodies.keys() - dependencies.keys()):
        for name in pending:
            referenced_tables = set(
                re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", bodies[name])
            )
            dependencies[name] = sorted(referenced_tables & _SQL_FILES.keys())
            bodies |= {
                dep: _SQL_FILES[dep].read_text(encoding="utf-8")
                for dep in dependencies[name]
            }
    ctes = (
        f"{name} AS (\n{bodies[name]}\n)"
        for name in TopologicalSorter(dependencies).static_order()
    )
    statement = "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
    return re.sub(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)", _expand_macro, statement)


def _expand_macro(call: re.Match) -> str:
    args = [arg.strip() for arg in call[2].split(",")]
    return re.sub(
        r"@(\d)", lambda placeholder: args[int(placeholder[1])], _SQL_MACROS[call[1]]
    )
