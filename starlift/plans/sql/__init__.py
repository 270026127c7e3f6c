"""Reference DuckDB SQL queries that the tests compare with each job's output.

`<job>.sql` favors clarity over speed and queries views named after the tables. Nondeterministic
columns, such as generated ids and load timestamps, are omitted. `$name` expands to the common
table expressions in `steps/<name>.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Return the SQL statement for the job `name`, with step placeholders expanded recursively."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"\n{build_statement(f'steps/{match[1]}')}", sql
    )
