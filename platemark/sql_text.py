"""Reference DuckDB statements used to verify query results independently.

Each statement lives in the ``sql`` directory of its query's package. It can declare dependencies on
its first line, e.g. ``-- uses: clean_inspections``, and then select from them as CTEs. An entry
``a=b`` substitutes statement ``b`` for ``a`` in the statements that follow.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _add_cte(ctes: dict[str, str], name: str, source: str) -> None:
    (path,) = Path(__file__).parent.glob(f"*/sql/{source}.sql")
    body = path.read_text(encoding="utf-8").strip()
    if body.startswith(_USES_DIRECTIVE):
        dependencies, _, body = body.removeprefix(_USES_DIRECTIVE).partition("\n")
        for entry in dependencies.split(","):
            dependency, _, override = entry.strip().partition("=")
            if dependency not in ctes:
                _add_cte(ctes, dependency, override or dependency)
    ctes[name] = body


def statement(name: str) -> str:
    """Build a self-contained SQL statement over views named after the data directory's tables."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def statement_names() -> set[str]:
    """Return all statement names. A query's reference statement has the same name as the query."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}
