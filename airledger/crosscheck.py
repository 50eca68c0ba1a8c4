"""Reference DuckDB SQL for cross-checking query results.

Each SQL file is stored next to the code it checks and is written for clarity rather than scale. No job uses them.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_statement_paths(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of all SQL files in the package and ``extra_dirs``, keyed by statement name."""
    paths = [
        path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    ]
    paths_by_name = {path.stem: path for path in paths}
    if len(paths_by_name) < len(paths):
        raise ValueError("Two statements have the same name.")
    return paths_by_name


def render_duckdb_sql(name: str, *extra_dirs: Path) -> str:
    """Render ``<name>.sql``, recursively replacing each ``{{other}}`` with the statement of that name."""
    paths = find_statement_paths(*extra_dirs)

    def render(sql_name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: render(match[1]), paths[sql_name].read_text(encoding="utf-8")
        )

    return render(name)
