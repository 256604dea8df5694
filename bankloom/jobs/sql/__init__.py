"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

Each file is named after its result and may reference other files by name. Referenced files are
inlined as subqueries, so a statement can override their input by defining a CTE of the same name.
The statements favor obvious correctness over performance: some use all-pairs comparisons.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)( [a-z]+\b)?")
_CTE_NAME_PATTERN = re.compile(r"(\w+) AS \(\n")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str, cte_names: frozenset[str] = frozenset()) -> str:
    """Load the SQL statement for the named result, with its dependencies inlined."""
    return inline_dependencies(
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"), cte_names
    )


def inline_dependencies(sql: str, cte_names: frozenset[str] = frozenset()) -> str:
    """Inline referenced SQL files, unless shadowed by a CTE in this or an enclosing statement."""
    cte_names = cte_names.union(_CTE_NAME_PATTERN.findall(sql))

    def inline_reference(match: re.Match) -> str:
        keyword, name, alias = match.groups()
        if name in cte_names or not has_statement(name):
            return match.group()
        return f"{keyword} (\n{load_statement(name, cte_names)}){alias or ' ' + name}"

    return _TABLE_REFERENCE_PATTERN.sub(inline_reference, sql)
