"""Erasure of former representatives' personal data after the retention period, preserving ledger totals."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    ltrim,
    when,
)

from tierwright.functions.accounts import is_active
from tierwright.functions.money import to_money, total
from tierwright.functions.times import timestamp_ntz_literal
from tierwright.operators.merge import union_all
from tierwright.operators.skew import join_lookup

# An erased account's rows are deleted from personal data tables. In ledgers, only the account number is blanked.
PERSONAL_DATA_TABLES = (
    "accounts",
    "worklist",
    "kpi_snapshot",
    "kpi_history",
    "kpi_edits",
)
LEDGERS = ("invoices", "campaign_sales")
BLANK_ACCOUNT_NUMBER = " " * 10

_OWNER_KEY = ["owner", "dataset"]


def _account_number_column(table_name: str) -> str:
    return "invoiceaccount" if table_name == "invoices" else "accountnumber"


def _with_owner(df: DataFrame, table_name: str) -> DataFrame:
    """Add the trimmed account number as `owner`. Nulls become empty strings so that they can be detected as a hot key."""
    return df.withColumn(
        "owner", coalesce(ltrim(_account_number_column(table_name)), lit(""))
    )


def due_accounts(
    accounts: DataFrame, invoices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return removed accounts with no invoice dated or posted at or after the cutoff."""
    recent_invoices = invoices.filter(
        greatest("invoicedate", "postedat") >= timestamp_ntz_literal(cutoff)
    )
    removed_accounts = _with_owner(accounts.filter(~is_active()), "accounts").select(
        *_OWNER_KEY, lit(True).alias("is_due")
    )
    return removed_accounts.join(
        _with_owner(recent_invoices, "invoices").select(*_OWNER_KEY).distinct(),
        _OWNER_KEY,
        "left_anti",
    )


def erase_accounts(
    df: DataFrame, table_name: str, accounts_to_erase: DataFrame
) -> DataFrame:
    """Delete the given accounts' rows, or blank their account numbers in a ledger. Matching ignores leading padding."""
    flagged = join_lookup(
        _with_owner(df, table_name), accounts_to_erase, _OWNER_KEY, "left"
    )
    is_retained = isnull("is_due")
    if table_name in PERSONAL_DATA_TABLES:
        return flagged.filter(is_retained).select(*df.columns)
    account_col = _account_number_column(table_name)
    return flagged.withColumn(
        account_col, when(is_retained, col(account_col)).otherwise(BLANK_ACCOUNT_NUMBER)
    ).select(*df.columns)


def census(tables: Mapping[str, DataFrame], accounts_to_erase: DataFrame) -> DataFrame:
    """Count `rows`, `due_rows` and `accounts` per `table_name` and market, and sum `award_sales` for ledgers."""

    def aggregate_by_owner(table_name: str) -> DataFrame:
        sales = total("awardsales") if table_name in LEDGERS else to_money(lit(None))
        grouped = _with_owner(tables[table_name], table_name).groupBy(*_OWNER_KEY)
        return grouped.agg(count("*").alias("rows"), sales.alias("sales")).withColumn(
            "table_name", lit(table_name)
        )

    return (
        union_all([aggregate_by_owner(table_name) for table_name in tables])
        .join(accounts_to_erase, _OWNER_KEY, "left")
        .groupBy("table_name", "dataset")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(when(col("is_due"), col("rows")).otherwise(0)).alias("due_rows"),
            count_if(col("owner") != "").alias("accounts"),
            to_money(F.sum("sales")).alias("award_sales"),
        )
    )


def erasure_report(stats_before: DataFrame, stats_after: DataFrame) -> DataFrame:
    """Join the `census` results from before and after erasure. A market may have no rows left in a table."""
    counts_before = stats_before.selectExpr(
        "table_name", "dataset", "rows AS rows_before", "due_rows AS rows_erased"
    )
    after_cols = [
        coalesce(name, lit(0)).alias(f"{name}_after") for name in ("rows", "accounts")
    ]
    return counts_before.join(stats_after, ["table_name", "dataset"], "left").select(
        *counts_before.columns, *after_cols, "award_sales"
    )
