"""Single-node reference implementations of the jobs in DuckDB SQL.

The statements are written for clarity and ignore skew and cost. The tests compare each job's output
with that of its statement. `{{name}}` expands to the statement in `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def get_sql_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes.

    The statement reads from views named after the input tables.
    """
    template = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({get_sql_statement(match[1])})", template
    )
