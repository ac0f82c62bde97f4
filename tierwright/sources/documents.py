"""Read and write canonical orders as JSON Lines for the order system."""

from pyspark.sql import DataFrame, SparkSession

from tierwright.functions.order_map import CANONICAL_ORDER_SCHEMA
from tierwright.schemas import LONG, build_struct, require_columns

ORDER_DOCUMENT = build_struct(build_struct(delivery_id=LONG), CANONICAL_ORDER_SCHEMA)


def write_order_documents(orders: DataFrame, path: str) -> None:
    """Write canonical orders to a directory that must not already exist. Null fields are omitted."""
    require_columns("canonical orders", orders.schema, ORDER_DOCUMENT)
    orders.select(*ORDER_DOCUMENT.names).write.json(path)


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, ORDER_DOCUMENT, mode="FAILFAST")
