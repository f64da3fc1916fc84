"""Reference DuckDB SQL for each query, used by the tests to compute expected results.

`sql/<query>.sql` holds one statement, and `sql/steps/` holds shared intermediate steps. A statement
can reference the input tables and any other statement or step by name. The SQL is written to be
easy to verify on small data, not to be fast.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
QUERY_FILES = sorted(SQL_FOLDER.glob("*.sql"))

_SQL_FILES_BY_NAME = {path.stem: path for path in SQL_FOLDER.rglob("*.sql")}


def load_with_dependencies(path: Path) -> dict[str, str]:
    """Load a SQL file and its transitive dependencies, keyed by name in dependency order."""
    sql, statements = path.read_text("utf-8"), {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        if name in _SQL_FILES_BY_NAME:
            statements |= load_with_dependencies(_SQL_FILES_BY_NAME[name])
    return statements | {path.stem: sql}


def build_standalone_sql(path: Path) -> str:
    """Inline a SQL file's dependencies as CTEs so the query needs only the input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in load_with_dependencies(path).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {path.stem}"
