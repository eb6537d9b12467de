"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

Each job's statement is in the ``sql`` folder next to its code, and shared definitions are in this
package. They favour readability over speed; the tests compare job output against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent.parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its transitive ``-- uses:`` dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep for line in _USES_PATTERN.findall(_text(name)) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _text(name: str) -> str:
    (path,) = _PACKAGE_ROOT.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
