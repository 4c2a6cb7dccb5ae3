"""Reference DuckDB queries over the raw tables that define each job's expected output for tests.

Each package keeps its statements in its `sql` folder. A statement can reference another as `${name}`.
"""

from collections.abc import Mapping
from functools import cache
from pathlib import Path
from string import Template


def load_statements(root: Path) -> dict[str, str]:
    """Load the SQL statements of all packages under `root`, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in root.glob("*/sql/*.sql")
    }


@cache
def library_statements() -> dict[str, str]:
    return load_statements(Path(__file__).parent)


def expand_references(
    statement: str, statements: Mapping[str, str] | None = None
) -> str:
    """Replace each `${name}` reference in a statement with its definition as a subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {
            name: f"({resolve_definition(name, statements)})"
            for name in template.get_identifiers()
        }
    )


def resolve_definition(name: str, statements: Mapping[str, str] | None = None) -> str:
    return expand_references((statements or library_statements())[name], statements)
