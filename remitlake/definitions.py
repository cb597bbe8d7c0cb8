"""Reference SQL definitions of the reports.

Each ``.sql`` file sits next to the code it specifies and queries the lake's tables with DuckDB, in UTC.
The queries define the expected results without regard for scale, and the tests compare the Spark output
against them. A ``-- uses: a, b`` line includes other definitions as CTEs of the same name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    """Return all definition names, sorted. A report's definition has the same name as the report."""
    return sorted(_FILES)


def sql(name: str) -> str:
    """Return a definition as a self-contained query, with its dependencies inlined as CTEs."""
    query = _FILES[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dependency} AS (\n{sql(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
