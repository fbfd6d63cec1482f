"""Load the reference DuckDB SQL that defines each job's result over the input tables.

A ``.sql`` file next to each job specifies its expected output without regard to scalability, and
the tests compare the two. A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

import functools
import re
from pathlib import Path


@functools.cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively inlining the statements it references."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
