"""DuckDB SQL reference implementations of the queries, used by tests to compute expected results.

Each statement has its own file, in a directory named after the query's module. A `{{name}}`
placeholder expands to another statement or a raw table name. `{{name a=b}}` expands to that
statement with its references to `a` replaced by `b`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+)((?:\s+\w+=\w+)*)\}\}")


def expected_sql(name: str, **overrides: str) -> str:
    """Render the named statement as self-contained SQL over the raw tables."""

    def expand_placeholder(match: re.Match) -> str:
        inherited_overrides = dict(overrides)
        target = inherited_overrides.pop(match[1], match[1])
        if target not in _load_statements():
            return target
        local_overrides = dict(pair.split("=") for pair in match[2].split())
        return f"(\n{expected_sql(target, **inherited_overrides | local_overrides)})"

    return _PLACEHOLDER.sub(expand_placeholder, _load_statements()[name])


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.glob("*/*.sql")
    }
