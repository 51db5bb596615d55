"""Reference implementations of each job in plain DuckDB SQL.

The statements live in each package's ``sql`` folder. They favour readability over speed and share
no code with the jobs, so tests can compare the two. Two conventions make them composable:

* ``-- uses: a, b`` makes the statements ``a`` and ``b`` available as CTEs.
* ``${a}`` inlines the full query for ``a``. Inside a ``WITH`` clause that shadows a raw table,
  this evaluates ``a`` against the modified table.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_definition(name: str) -> bool:
    return name in _load_statements()


def render_definition(name: str) -> str:
    """Render a definition as a self-contained query over the raw and inbound tables."""
    ctes = [
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _INCLUDE_PATTERN.sub(lambda match: render_definition(match[1]), query)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [cte for dep in direct_deps for cte in _resolve_dependencies(dep)] + [name]
