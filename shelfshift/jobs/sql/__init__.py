"""Reference DuckDB SQL over the input tables for each job with an exactly defined result.

The statements favour readability over performance: they define the expected results that the jobs are
tested against. A statement can use another as a subquery through a `{name}` placeholder.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the statement `name`, recursively inlining referenced statements as subqueries."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
