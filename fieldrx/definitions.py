"""Load the reference SQL definitions stored alongside the jobs.

They are written for DuckDB over views named after the input tables, with the default settings
hard-coded. They specify each job's expected output regardless of scalability, and the tests
validate the jobs against them. ``${name}`` includes another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def is_defined(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with all includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
