"""Independent reference implementations of the jobs, written as DuckDB SQL over the bank's tables.

A job's reference query is the ``.sql`` file named after it, next to its module; the tests compare their results.
The query omits nondeterministic columns, such as random keys. A ``${name}`` placeholder expands to the
shared subquery ``name.sql`` in this package.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable[..., object]) -> str | None:
    """Return the reference SQL for ``job``, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def expand_subquery(match: re.Match[str]) -> str:
        return (
            f"(\n{_expand_sql_template(Path(__file__).with_name(f'{match[1]}.sql'))})"
        )

    return re.sub(r"\$\{(\w+)\}", expand_subquery, path.read_text(encoding="utf-8"))
