"""DuckDB reference queries that reproduce each job's output without Spark.

Each query is stored in the ``sql`` directory of its job's package and expects the input tables to
be registered as views of the same name. A ``${name}`` placeholder expands to the named query.
"""

import re
from pathlib import Path


def render_sql(name: str) -> str:
    """Load the query called ``name`` and recursively expand its placeholders."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"Expected one SQL statement named {name!r}, found {len(paths)}")
    template = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda placeholder: render_sql(placeholder[1]), template
    )
