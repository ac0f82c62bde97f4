"""Skew-tolerant top-N, running totals and ranks that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lag, lit, spark_partition_id

from tierwright.functions.columns import ColumnOrName
from tierwright.functions.money import coalesce_zero
from tierwright.operators.skew import HotKeys
from tierwright.scratch import materialize

# Width, in currency units, of the bands used to rank amounts. Each band holds at most 100,000 distinct amounts.
_BAND_WIDTH = 1000


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `place`.

    Spark applies the limit in every input partition before the shuffle, so a group of any size sends at
    most `n` rows per partition to its reduce task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def deduplicate_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Drop duplicate rows. `order_cols` must end with the row id, and each group must fit in one task.

    Unlike `distinct`, this adds no extra shuffle when followed by a window with the same partitioning and order.
    """
    is_duplicate = lag(order_cols[-1]).over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    ) == col(order_cols[-1])
    return (
        df.withColumn("is_copy", is_duplicate)
        .filter("is_copy IS NOT TRUE")
        .drop("is_copy")
    )


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate rows and add `running_total`, the inclusive cumulative sum of `value_col` within each group.

    `order_cols` must end with the row id. Groups too large for one task are range-partitioned into even blocks,
    which are materialized because Spark resamples the range boundaries on every evaluation.
    """
    hot_keys = HotKeys(df, group_cols)
    hot_rows, regular_rows = hot_keys.split(df)
    cumulative_sum = coalesce_zero(
        F.sum(value_col).over(_cumulative_window(group_cols, order_cols))
    )
    totals = deduplicate_in_groups(regular_rows, group_cols, order_cols).withColumn(
        "running_total", cumulative_sum
    )
    if not hot_keys:
        return totals
    range_partitioned = hot_rows.distinct().repartitionByRange(
        hot_keys.tasks_needed, *group_cols, *order_cols
    )
    blocks = materialize(
        range_partitioned.withColumn("block", spark_partition_id()), "ordered-blocks"
    )
    return totals.unionByName(
        _running_totals_by_block(blocks, group_cols, order_cols, value_col).drop(
            "group_total"
        )
    )


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Deduplicate rows and number them from 1 within groups of any size. `order_cols` must end with the row id."""
    numbered = running_totals(
        df.withColumn("one", lit(1)), group_cols, order_cols, "one"
    )
    return numbered.drop("one").withColumnRenamed("running_total", output_col)


def amount_distribution(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """For each group and distinct amount, count the rows equal to it (`ties`) and at or above it (`reach`).

    A row's descending rank is ``reach - ties + 1`` out of `group_total` rows. Keys and amounts must not be null.
    """
    counts = df.groupBy(*group_cols, amount_col).agg(count("*").alias("ties"))
    bands = counts.withColumn(
        "block", floor(col(amount_col).cast("double") / -_BAND_WIDTH)
    )
    return _running_totals_by_block(
        bands, group_cols, [desc(amount_col)], "ties"
    ).withColumnRenamed("running_total", "reach")


def _cumulative_window(
    group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _running_totals_by_block(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    value_col: str,
) -> DataFrame:
    """Add `running_total` and `group_total`. The `block` number must be non-decreasing when sorted by `order_cols`.

    Each block is summed independently, then offset by the total of the preceding blocks.
    """
    block_key = [*group_cols, "block"]
    # Spark infers these filters on one side of the join below. Applying them to both lets the sides reuse their input.
    df = df.filter(" AND ".join(f"{column} IS NOT NULL" for column in block_key))
    subtotal = col("subtotal")
    offsets = (
        df.groupBy(*block_key)
        .agg(coalesce_zero(F.sum(value_col)).alias("subtotal"))
        .select(
            *block_key,
            (
                F.sum(subtotal).over(_cumulative_window(group_cols, ["block"]))
                - subtotal
            ).alias("carried"),
            F.sum(subtotal).over(Window.partitionBy(*group_cols)).alias("group_total"),
        )
    )
    return (
        df.withColumn(
            "running_total",
            coalesce_zero(
                F.sum(value_col).over(_cumulative_window(block_key, order_cols))
            ),
        )
        .join(offsets, block_key)
        .withColumn("running_total", col("running_total") + col("carried"))
        .drop("block", "carried")
    )
