"""Read source tables, each stored as a Parquet file or directory ``<name>.parquet`` in a common input directory.

A job's output directory can also serve as the input directory. Tables published there, such as the snapshot and
the history, are read at their latest version, and all other tables fall back to that job's own input directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwright.concurrency import map_concurrently
from tierwright.schemas import (
    JOURNAL_LAYOUT,
    SOURCE_TABLES,
    build_struct,
    require_columns,
)
from tierwright.sources.outputs import INVOICE_QUARANTINE, JOURNAL, PUBLISHED_SOURCES
from tierwright.sources.store import SOURCE_DIR, Store, filter_by_market


def table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a source table, or None if a job has published a newer version of it."""
    store = Store(spark, data_dir)
    if store.holds(PUBLISHED_SOURCES[name]) or (
        name == "invoices" and store.holds(JOURNAL)
    ):
        return None
    source_dir = store.progress.get(SOURCE_DIR)
    return (
        table_path(spark, source_dir, name)
        if source_dir
        else f"{data_dir}/{name}.parquet"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, market: str | None = None
) -> DataFrame:
    """Read a table using its declared schema.

    The file schema is validated first, because Spark would read a missing column as nulls and the rules would
    silently grade accounts on them. The invoice journal retains any `JOURNAL_LAYOUT` columns that are present.
    """
    store = Store(spark, data_dir)
    if store.holds(PUBLISHED_SOURCES[name]):
        return filter_by_market(store.read(PUBLISHED_SOURCES[name]), market)
    if name == "invoices" and store.holds(JOURNAL):
        quarantined_df = store.read(INVOICE_QUARANTINE).drop("reject_reason")
        return filter_by_market(store.read(JOURNAL).unionByName(quarantined_df), market)
    if SOURCE_DIR in store.progress:
        return read_table(spark, store.progress[SOURCE_DIR], name, market)
    path = f"{data_dir}/{name}.parquet"
    expected_schema = SOURCE_TABLES[name]
    actual_schema = spark.read.parquet(path).schema
    require_columns(name, actual_schema, expected_schema)
    layout_schema = StructType(
        [
            field
            for field in JOURNAL_LAYOUT
            if name == "invoices" and field.name in actual_schema.names
        ]
    )
    return filter_by_market(
        spark.read.schema(build_struct(expected_schema, layout_schema)).parquet(path),
        market,
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, market: str | None = None
) -> list[DataFrame]:
    """Call `read_table` for several tables, running file listing and schema validation concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name, market), names
    )
