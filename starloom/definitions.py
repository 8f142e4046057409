"""Reference implementations of the jobs in DuckDB SQL.

Each package has a ``sql`` folder with one file per result. The queries are written independently
of the Spark code and favour simplicity over scalability; the tests compare the two. A query
references source tables by name and declares dependencies on other results in a ``-- uses:`` line.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlDefinitions:
    """Registry of the SQL files in the library and any additional folders, keyed by file stem."""

    def __init__(self, *folders: Path):
        roots = (Path(__file__).parent, *folders)
        self._files = {
            file.stem: file for root in roots for file in root.rglob("*.sql")
        }

    def __iter__(self) -> Iterator[str]:
        return iter(self._files)

    def text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def dependencies(self, name: str) -> list[str]:
        """Return the transitive dependencies of ``name`` in topological order."""
        directives = [
            line
            for line in self.text(name).splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        direct_deps = [
            part.strip()
            for line in directives
            for part in line.removeprefix(_USES_DIRECTIVE).split(",")
        ]
        ordered_deps = [
            dep
            for direct_dep in direct_deps
            for dep in (*self.dependencies(direct_dep), direct_dep)
        ]
        return list(dict.fromkeys(ordered_deps))

    def statement(self, name: str) -> str:
        """Build a self-contained query over the source tables, with dependencies as CTEs."""
        ctes = [
            f"{cte_name} AS (\n{self.text(cte_name)})"
            for cte_name in (*self.dependencies(name), name)
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
