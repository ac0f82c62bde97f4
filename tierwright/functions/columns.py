"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_optional_expression(sql: str | None) -> Column | None:
    """Parse an optional job parameter as a SQL expression, or return None if it is unset."""
    return None if sql is None else expr(sql)


def holds(condition: ColumnOrName) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))
