"""Reference SQL definitions of the queries, in DuckDB's dialect. Tests validate query results against them.

Each is stored in ``sql/<name>.sql``. A ``-- uses: a, b`` line includes other definitions as CTEs. ``$WS``
expands to the whitespace characters, and ``$FROM_SIXTHS(x)`` divides a sum expressed in sixths by 6 and rounds
it to four decimals, treating null as 0.
"""

from __future__ import annotations

import re
from importlib.resources import files

from salesloom.functions.text import WHITE_SPACE

_SQL_DIR = files(__package__) / "sql"
# DuckDB divides decimals in floating point, so scale by 10,000 and use integer division instead.
_FROM_PARTS_SQL = r"coalesce((((\1 * 10000)::HUGEINT + 3 * sign(\1)) // 6)::DECIMAL(28, 0) * 0.0001, 0)::DECIMAL(28, 4)"


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a definition and expand it into a self-contained SQL statement over the warehouse tables."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    sql = sql.replace(
        "$WS",
        "(" + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")",
    )
    sql = re.sub(r"\$FROM_SIXTHS\((\w+)\)", _FROM_PARTS_SQL, sql)
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_sql_definition(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
