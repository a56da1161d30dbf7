"""Reference definitions of the job outputs, as plain DuckDB SQL over the landed tables.

Each query is named after its job and lives in the `sql` directory next to it. The queries favor
readability over scalability, and the tests check each job's output against its query. A
`{{name}}` placeholder expands to the text of another query.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")


def load_sql_definition(name: str) -> str:
    """Load the named SQL query and recursively expand its placeholders."""
    for sql_dir in _SQL_DIRS:
        sql_file = files("hourline").joinpath(f"{sql_dir}/{name}.sql")
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: load_sql_definition(match[1]), template
            )
    raise KeyError(f"No SQL states {name}")
