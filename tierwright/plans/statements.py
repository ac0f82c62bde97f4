"""DuckDB SQL reference queries for the jobs, using their default parameters.

The ``.sql`` files beside the jobs are written for clarity, not speed, and the tests compare each job's output with
its query's. A query reads the source tables as views and may embed another as a subquery with ``{{name}}``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_statement(name: str) -> bool:
    return name in _files()


def load_sql_statement(name: str) -> str:
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_statement(match[1])})", sql
    )
