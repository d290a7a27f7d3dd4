"""Reference SQL definitions of job results.

Every job with a deterministic result has a ``sql/<job>.sql`` file in its package, written for
DuckDB and not optimized for scale. Tests validate the Spark jobs against these queries. A
``$name`` placeholder references the query in ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _load_sql_templates() -> dict[str, Template]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: Template(path.read_text(encoding="utf-8")) for path in files}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_sql_templates()


def get_sql_definition(name: str) -> str:
    """Build a standalone query for ``name`` over the source tables, with dependencies as CTEs."""
    templates = _load_sql_templates()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            dependencies = templates[cte_name].get_identifiers()
            for dependency in dependencies:
                add_cte(dependency)
            ctes[cte_name] = templates[cte_name].safe_substitute(
                {dep: dep for dep in dependencies}
            )

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
