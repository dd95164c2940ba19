"""Reference queries in plain DuckDB SQL that the jobs are tested against.

Each statement is named after its job and lives in a ``sql`` directory next to it. Statements favor
readability over scalability. A ``{{name}}`` placeholder includes another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
NAMES = frozenset(_SQL_FILES)


def expand_statements(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Load and expand the named statement. It queries views named after the dataset's tables."""
    return expand_statements(_SQL_FILES[name].read_text(encoding="utf-8"))
