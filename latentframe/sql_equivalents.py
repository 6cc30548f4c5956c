"""Load the DuckDB SQL equivalents of jobs run with their default parameters.

Each statement is stored in the `sql` directory next to its job. A `$name` placeholder expands to
the common table expressions in `plans/sql/shared/name.sql`.
"""

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


def sql_equivalents() -> dict[str, str]:
    """Return the rendered SQL statements, keyed by job name."""
    shared_ctes = {
        path.stem: path.read_text("utf-8")
        for path in PACKAGE_DIR.glob("plans/sql/shared/*.sql")
    }
    return {
        path.stem: Template(path.read_text("utf-8")).substitute(shared_ctes)
        for path in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))
    }
