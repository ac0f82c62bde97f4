"""Expressions for the tables' wall-clock timestamps that do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, timestamp_add, to_date

from tierwright.functions.columns import ColumnOrName


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )
