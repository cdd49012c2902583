"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

`sql/<query>.sql` reads the input tables by name and can reference another definition as `{{query}}`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definition(query_name: str) -> str:
    """Load a query's SQL as a single statement, inlining referenced definitions as subqueries."""
    template = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )


def load_sql_definitions() -> dict[str, str]:
    """Load all SQL definitions, keyed by query name."""
    return {
        path.stem: load_sql_definition(path.stem)
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }
