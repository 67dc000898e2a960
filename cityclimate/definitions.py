"""Reference SQL definitions, in DuckDB's dialect, used to verify the results of the Spark jobs.

Each is stored next to its job as ``sql/<name>.sql`` and reads the archive's tables as views. It is
written for clarity rather than scale. A ``-- Uses: a, b`` line declares its dependencies.
``${a}`` expands to the full definition as a subquery, which then reads any tables shadowed by an
enclosing ``WITH`` clause.
"""

import re
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


def _resolve_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add a statement's transitive dependencies to ``resolved`` in topological order."""
    for name in _parse_dependencies(sql):
        if name not in resolved:
            text = _SQL_FILES[name].read_text(encoding="utf-8")
            _resolve_dependencies(text, resolved)
            resolved[name] = text
    return resolved


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs and expand its subquery placeholders."""
    ctes = ",\n".join(
        f"{name} AS (\n{text})" for name, text in _resolve_dependencies(sql, {}).items()
    )
    template = Template(f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql)
    return template.safe_substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )


def load_definition(name: str) -> str:
    """Load the named definition as a single runnable statement."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
