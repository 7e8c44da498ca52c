"""Reference queries in plain DuckDB SQL, for cross-checking each job's result on a sample.

The queries are stored in the ``sql`` folder next to the job and use its default arguments. They
share no code with the Spark plans. A ``-- uses: a, b`` directive prepends the named queries as
common table expressions (CTEs).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_plain_sql(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Load ``<name>.sql`` with its dependencies as CTEs. The query reads views named after the input tables."""
    sql_files = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_folders)
        for path in root.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def load_with_dependencies(cte_name: str) -> None:
        statement = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_RE.findall(statement):
            for dependency in directive.split(", "):
                load_with_dependencies(dependency)
        statements.setdefault(cte_name, statement)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
