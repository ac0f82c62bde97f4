"""Allocate returns to earlier sales in last-in, first-out (LIFO) order.

A regular account's invoices are matched with a stack in one sorted pass. An account too large for one task is
range-partitioned by time into blocks, and the same pass runs three times: within each block, across the blocks'
unmatched totals, and across the unmatched entries of each pair of blocks matched by the second pass.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY
from tierwright.functions.columns import ColumnOrName
from tierwright.functions.money import to_money
from tierwright.operators.sales import key_by_account
from tierwright.operators.skew import HotKeys
from tierwright.schemas import LONG, STRING, build_struct
from tierwright.scratch import materialize

# Entries with the same key share a LIFO stack.
_STACK_KEY = [*ACCOUNT_NUMBER_FIRST_KEY, "part"]
_ENTRY_COLUMNS = ["at", "id", "campaign"]
_MATCH_SCHEMA = build_struct(
    build_struct(accountnumber=STRING, dataset=STRING, part=LONG),
    build_struct(return_at=LONG, return_id=LONG, return_campaign=STRING),
    build_struct(sale_at=LONG, sale_id=LONG, sale_campaign=STRING),
    cents=LONG,
)


def allocate_returns(invoices: DataFrame) -> DataFrame:
    """Allocate returns to sales, producing one row per allocation. Any unmatched remainder has null sale columns."""
    entries = key_by_account(
        invoices.where("invoicedate IS NOT NULL AND awardsales != 0"), "invoiceaccount"
    ).selectExpr(
        *ACCOUNT_NUMBER_FIRST_KEY,
        "0L AS part",
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', invoicedate) AS at",
        "invoice_id AS id",
        "purpose AS campaign",
        "CAST(awardsales * 100 AS long) AS cents",
    )
    hot_keys = HotKeys(entries, ACCOUNT_NUMBER_FIRST_KEY)
    hot_entries, regular_entries = hot_keys.split(entries)
    matches = _match_lifo(regular_entries)
    if hot_keys:
        range_partitioned = hot_entries.distinct().repartitionByRange(
            hot_keys.tasks_needed, *ACCOUNT_NUMBER_FIRST_KEY, "at", "id"
        )
        blocks = materialize(
            range_partitioned.withColumn("part", spark_partition_id().cast("long")),
            "invoice-blocks",
        )
        matches = matches.unionByName(_match_across_blocks(blocks))
    amount = to_money(col("cents").cast("decimal(20,0)") / 100).alias("amount")
    return matches.select(
        *ACCOUNT_KEY, "return_id", "sale_id", "return_campaign", "sale_campaign", amount
    )


def _match_lifo(entries: DataFrame, with_unreturned: bool = False) -> DataFrame:
    """Match returns to sales in LIFO order per stack key. Optionally emit unreturned sales with null return columns."""
    schema = to_arrow_schema(_MATCH_SCHEMA)
    null_entry = (None, None, None)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    def get_unreturned_sales(stack: list[list]) -> list[tuple]:
        return [
            (*sale[:3], *null_entry, *sale[3:6], sale_balance)
            for sale, sale_balance in stack
            if with_unreturned
        ]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, previous_row = [], null_entry
        for batch in batches:
            matches = []
            for row in zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            ):
                if row == previous_row:
                    continue
                if row[:3] != previous_row[:3]:
                    matches += get_unreturned_sales(stack)
                    stack = []
                previous_row, return_balance = row, -row[6]
                if return_balance < 0:
                    stack.append([row, -return_balance])
                while return_balance > 0 and stack:
                    sale, sale_balance = stack.pop()
                    matches.append(
                        (*row[:6], *sale[3:6], min(sale_balance, return_balance))
                    )
                    if sale_balance > return_balance:
                        stack.append([sale, sale_balance - return_balance])
                    return_balance -= sale_balance
                if return_balance > 0:
                    matches.append((*row[:6], *null_entry, return_balance))
            yield to_record_batch(matches)
        yield to_record_batch(get_unreturned_sales(stack))

    sorted_entries = (
        entries.select(*_STACK_KEY, *_ENTRY_COLUMNS, "cents")
        .repartition(*_STACK_KEY)
        .sortWithinPartitions(*_STACK_KEY, "at", "id")
    )
    return sorted_entries.mapInArrow(match_partition, _MATCH_SCHEMA)


def _match_across_blocks(blocks: DataFrame) -> DataFrame:
    """Match returns to sales for accounts whose entries are partitioned into consecutive blocks.

    Across blocks, each block acts as one return (its unmatched returns) followed by one sale (its unreturned sales).
    """
    intra_block_matches = materialize(
        _match_lifo(blocks, with_unreturned=True), "block-matches"
    )
    unmatched_returns = _select_match_side(
        intra_block_matches.where("sale_id IS NULL"), "return"
    )
    unreturned_sales = _select_match_side(
        intra_block_matches.where("return_id IS NULL"), "sale"
    )

    def aggregate_by_block(df: DataFrame, sign: int) -> DataFrame:
        totals = df.groupBy(*_STACK_KEY).agg((F.sum("cents") * sign).alias("cents"))
        return totals.selectExpr(
            *ACCOUNT_NUMBER_FIRST_KEY,
            "0L part",
            "part at",
            f"{sign}L id",
            "string(NULL) campaign",
            "cents",
        )

    transfers = _match_lifo(
        aggregate_by_block(unmatched_returns, -1).union(
            aggregate_by_block(unreturned_sales, 1)
        )
    )
    transfers = materialize(
        transfers.withColumn("transfer", monotonically_increasing_id()),
        "block-transfers",
    )
    returns_by_transfer = _split_entries_by_transfer(
        unmatched_returns,
        ["at", "id"],
        transfers.withColumn("part", col("return_at")),
        [desc("sale_at")],
    )
    latest_first = [desc("at"), desc("id")]
    sales_by_transfer = _split_entries_by_transfer(
        unreturned_sales,
        latest_first,
        transfers.withColumn("part", col("sale_at")),
        ["return_at"],
    )
    cross_block_matches = _match_lifo(
        sales_by_transfer.unionByName(
            returns_by_transfer.withColumn("cents", -col("cents"))
        )
    )
    return intra_block_matches.where(
        "return_id IS NOT NULL AND sale_id IS NOT NULL"
    ).unionByName(cross_block_matches)


def _select_match_side(matches: DataFrame, side: str) -> DataFrame:
    return matches.select(
        *_STACK_KEY,
        *(col(f"{side}_{name}").alias(name) for name in _ENTRY_COLUMNS),
        "cents",
    )


def _split_entries_by_transfer(
    entries: DataFrame,
    entry_order: list[ColumnOrName],
    transfers: DataFrame,
    transfer_order: list[ColumnOrName],
) -> DataFrame:
    """Split each block's entries into one new `part` per transfer by intersecting their cumulative amount ranges."""

    def with_cumulative_range(
        df: DataFrame, order_cols: list[ColumnOrName], prefix: str
    ) -> DataFrame:
        end = F.sum("cents").over(Window.partitionBy(*_STACK_KEY).orderBy(*order_cols))
        return df.withColumns(
            {f"{prefix}_start": end - col("cents"), f"{prefix}_end": end}
        ).drop("cents")

    joined = with_cumulative_range(entries, entry_order, "entry").join(
        with_cumulative_range(transfers, transfer_order, "transfer"), _STACK_KEY
    )
    overlap = least("entry_end", "transfer_end") - greatest(
        "entry_start", "transfer_start"
    )
    return joined.where(overlap > 0).select(
        *ACCOUNT_NUMBER_FIRST_KEY,
        col("transfer").alias("part"),
        *_ENTRY_COLUMNS,
        overlap.alias("cents"),
    )
