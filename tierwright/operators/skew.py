"""Data skew utilities: broadcast size checks, hot key joins and partition balancing."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, struct, to_json

from tierwright.scratch import materialize

# Spark config key and default for the row count above which a key is split across multiple tasks.
ROWS_PER_TASK_SETTING = "spark.tierwright.rowsPerTask"
ROWS_PER_TASK = 1_000_000
# Caps the hot key list, which is broadcast. A key beyond the cap is still fully processed,
# by a single task, and accounts for less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_HOT_LOOKUP_BYTES = 32 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def _rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def prevent_large_broadcast(keys_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would otherwise broadcast more keys than the per-task row limit.

    Spark's estimate is based on compressed files and ignores row expansion, so a few megabytes can become
    a gigabyte hash table. The count is skipped if the keys would be within the limit even at one bit per row.
    """
    max_rows = _rows_per_task(keys_df)
    needs_count = fits_broadcast(keys_df) and estimated_bytes(keys_df) * 8 > max_rows
    return (
        keys_df.hint("merge") if needs_count and keys_df.count() > max_rows else keys_df
    )


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `filter_df` with a broadcast semi join, avoiding a shuffle.

    If the keys exceed the session's broadcast threshold, all rows are kept. This is only an optimization
    ahead of an aggregation and never replaces the subsequent join.
    """
    keys_df = filter_df.select(*key)
    return (
        df.join(broadcast(keys_df), list(key), "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


class HotKeys:
    """Keys that exceed the per-task row limit, detected in a single aggregation. Falsy if there are none."""

    def __init__(self, df: DataFrame, key: Sequence[str]):
        rows_per_task = _rows_per_task(df)
        counts = df.groupBy(*key).count().filter(col("count") > rows_per_task)
        self._key = list(key)
        self._largest = counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).toArrow()
        self.tasks_needed = ceil(
            sum(self._largest["count"].to_pylist()) / rows_per_task
        )

    def __bool__(self) -> bool:
        return self.tasks_needed > 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into hot key rows and all other rows without a shuffle."""
        if not self:
            return df.limit(0), df
        keys_df = broadcast(df.sparkSession.createDataFrame(self._largest))
        return df.join(keys_df, self._key, "left_semi"), df.join(
            keys_df, self._key, "left_anti"
        )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a skewed `df` to a `lookup` that has few rows per key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise only its hot key rows are broadcast,
    so hot keys avoid the shuffle and the remaining keys use a balanced shuffle join. If those lookup rows exceed
    MAX_HOT_LOOKUP_BYTES, the hot keys are shuffled too and adaptive query execution (AQE) splits them.
    """
    key = list(key)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    if hot_keys := HotKeys(df, key):
        hot_df, remaining_df = hot_keys.split(df)
        hot_lookup = materialize(hot_keys.split(lookup)[0], "hot-lookup")
        if _json_size_bytes(hot_lookup) <= MAX_HOT_LOOKUP_BYTES:
            return remaining_df.join(lookup, key, how).unionByName(
                hot_df.join(broadcast(hot_lookup), key, how)
            )
    return df.join(lookup, key, how)


def _json_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows serialized as JSON. File size would underestimate their memory footprint."""
    return df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def rebalance(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Colocate equal values in evenly sized partitions. No-op without AQE, which is needed to split skewed keys."""
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", *partition_cols) if aqe_enabled else df


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to the default parallelism if the input files are too small to split across the cores.

    Useful before expensive per-row work. A table large enough to utilize the cluster is returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    parallelism = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    if size_bytes >= min_split_bytes * parallelism / 4:
        return df
    return df.repartition(parallelism, *partition_cols)
