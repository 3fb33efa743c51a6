"""Reference SQL statements stored alongside the jobs.

Each `.sql` file defines the expected output of the job of the same name in plain DuckDB SQL, with no regard for
scale, and the tests compare the job against it. A file may select from the dependencies listed in its `-- uses:`
line, and a `-- replacing:` line substitutes one of those for an upstream step.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including shared steps."""
    return list(_files())


def _resolve_dependencies(path: Path) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name and in dependency order."""
    sql, ctes = path.read_text(encoding="utf-8"), {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(_files()[dependency])
    for name, replacement in re.findall(
        r"^-- replacing: (\w+) by (\w+)$", sql, re.MULTILINE
    ):
        ctes[name] = f"SELECT * FROM {replacement}\n"
    return ctes | {path.stem: sql}


def build_query_from_file(path: Path) -> str:
    """Build a self-contained query from a SQL file. The query reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(path).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {path.stem}"


def load_statement(name: str) -> str:
    """Return the self-contained reference query for one of the library's jobs or steps."""
    return build_query_from_file(_files()[name])
