"""Reference SQL, in DuckDB's dialect, that specifies the expected query results.

Each package keeps its specs in its ``sql`` folder, and the tests compare query results against
them. They are written for clarity on small datasets, over views named after the tables in a data
folder. A ``{{name}}`` placeholder includes the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path


def spec_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by spec name."""
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def spec_sql(name: str) -> str:
    """Return the statement in ``name.sql`` with all placeholders expanded."""
    return expand(spec_files()[name].read_text(encoding="utf-8").strip())


def expand(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: spec_sql(match[1]), sql)
