"""Streaming file sources for the Parquet source tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tierwright.operators.skew import estimated_bytes
from tierwright.schemas import SOURCE_TABLES
from tierwright.sources.store import Store, Table
from tierwright.sources.tables import read_table, table_path

# Session config for the maximum input bytes per micro-batch. The default keeps a batch cheap to retry after a restart.
BATCH_BYTES_CONFIG_KEY = "spark.tierwright.bytesPerBatch"
DEFAULT_BATCH_BYTES = 16 << 30
# Files per micro-batch when a table has to be split, so that several tasks can read each batch in parallel.
_FILES_PER_BATCH = 4


def read_file_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files from a directory, oldest first, using the declared schema of table `name`.

    Micro-batches are limited by size in bytes, unless `files_per_batch` is given.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _get_max_batch_bytes(spark)}
    )
    return (
        spark.readStream.schema(SOURCE_TABLES[name]).options(**rate_limit).parquet(path)
    )


def replay_table(store: Store, data_dir: str, name: str, num_batches: int) -> DataFrame:
    """Replay a stored table as a stream of about `num_batches` micro-batches, or more if the byte limit requires it.

    A table with enough files is read in place. Otherwise it is first split into files staged in the store.
    Staging happens only once, so a restarted job sees the same files.
    """
    spark = store.spark
    staging_table = Table(f"{name}_arrivals", SOURCE_TABLES[name])
    if not store.holds(staging_table):
        source_df = read_table(spark, data_dir, name)
        if len(source_df.inputFiles()) >= max(num_batches, 2) and (
            path := table_path(spark, data_dir, name)
        ):
            return _replay_in_batches(source_df, path, name, num_batches)
        rows_per_file = ceil(source_df.count() / (num_batches * _FILES_PER_BATCH))
        store.publish(
            {
                staging_table: store.write(
                    staging_table, source_df, maxRecordsPerFile=rows_per_file
                )
            }
        )
    return _replay_in_batches(
        store.read(staging_table), *store.paths(staging_table), name, num_batches
    )


def _replay_in_batches(
    df: DataFrame, path: str, name: str, num_batches: int
) -> DataFrame:
    fits_one_batch = estimated_bytes(df) <= _get_max_batch_bytes(df.sparkSession)
    files_per_batch = (
        ceil(len(df.inputFiles()) / num_batches) if fits_one_batch else None
    )
    return read_file_stream(df.sparkSession, path, name, files_per_batch)


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(DEFAULT_BATCH_BYTES)))
