"""Reference implementations of each query in plain SQL (DuckDB dialect).

The statements live in the ``sql`` folder next to each ``queries`` module. They are written for
clarity rather than scale and share no code with the Spark jobs, which are tested against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_WAREHOUSE_SQL_PATH = Path(__file__).parent / "plans" / "warehouse.sql"


def with_warehouse_ctes(select_sql: str) -> str:
    """Prepend the CTEs that define the warehouse tables to a SELECT statement."""
    return f"{_WAREHOUSE_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_query_sql(query: Callable) -> str:
    """Load the reference SQL for ``query``, ready to run against the operational tables."""
    return with_warehouse_ctes(get_sql_path(query).read_text(encoding="utf-8"))
