"""Pivot and unpivot between the long KPI tables and one wide row per account.

The review rules distinguish a missing KPI row from a row with a null value, so wide rows
include a presence flag for each value.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, col, when

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY, Kpi
from tierwright.functions.columns import holds
from tierwright.functions.money import MONEY


def filter_kpis(df: DataFrame, *kpis: Kpi) -> DataFrame:
    """Filter a snapshot, history or edit table to the given KPIs."""
    return df.filter(col("kpi_cd").isin([kpi.value for kpi in kpis]))


def presence_column(kpi: Kpi) -> str:
    return f"has_{kpi.column}"


def has_row(kpi: Kpi) -> Column:
    """Return whether the snapshot has a row for the KPI, even if its value is null."""
    return holds(presence_column(kpi))


def _value_column(kpi: Kpi) -> str:
    return "kpi_val_txt" if kpi.is_text else "kpi_val_nr"


def pivot_stored_kpis(snapshot: DataFrame, *kpis: Kpi) -> DataFrame:
    """Pivot to one wide row per account that has any of the KPIs, using at most one aggregation."""
    kpi_df = filter_kpis(snapshot, *kpis)
    if len(kpis) == 1:
        (kpi,) = kpis
        return kpi_df.selectExpr(
            *ACCOUNT_KEY,
            f"{_value_column(kpi)} AS {kpi.column}",
            f"true AS {presence_column(kpi)}",
        )
    agg_exprs = []
    for kpi in kpis:
        matches_kpi = col("kpi_cd") == kpi.value
        agg_exprs.append(
            F.max(when(matches_kpi, col(_value_column(kpi)))).alias(kpi.column)
        )
        agg_exprs.append(bool_or(matches_kpi).alias(presence_column(kpi)))
    return kpi_df.groupBy(*ACCOUNT_NUMBER_FIRST_KEY).agg(*agg_exprs)


def with_stored_kpis(accounts: DataFrame, snapshot: DataFrame, *kpis: Kpi) -> DataFrame:
    """Add the stored KPI values, or null where an account has none."""
    return accounts.join(
        pivot_stored_kpis(snapshot, *kpis), ACCOUNT_NUMBER_FIRST_KEY, "left"
    )


def with_required_kpis(
    accounts: DataFrame, snapshot: DataFrame, *kpis: Kpi
) -> DataFrame:
    """Add the stored KPI values, keeping only accounts that have a row for every given KPI."""
    return accounts.join(
        pivot_stored_kpis(snapshot, *kpis).filter(reduce(and_, map(has_row, kpis))),
        ACCOUNT_NUMBER_FIRST_KEY,
    )


def unpivot_to_snapshot(wide_df: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    """Unpivot wide rows with a `campaign` column into one snapshot row per KPI, including null values."""

    def format_stack_args(kpi: Kpi) -> str:
        numeric_expr, text_expr = (
            ("NULL", kpi.column) if kpi.is_text else (kpi.column, "NULL")
        )
        return f"'{kpi.value}', CAST({numeric_expr} AS {MONEY}), CAST({text_expr} AS string)"

    stack_expr = f"stack({len(kpis)}, {', '.join(map(format_stack_args, kpis))}) AS (kpi_cd, kpi_val_nr, kpi_val_txt)"
    return wide_df.selectExpr(*ACCOUNT_KEY, stack_expr, "campaign")


def kpi_pivot(snapshot: DataFrame) -> DataFrame:
    """Pivot each account's KPIs into columns named after their codes, and add a `codes_present` array."""
    ordered_kpis = sorted(Kpi, key=lambda kpi: kpi.is_text)
    codes_present = array(
        *(when(col(presence_column(kpi)), kpi.value) for kpi in sorted(Kpi))
    )
    return pivot_stored_kpis(snapshot, *Kpi).select(
        *ACCOUNT_KEY,
        *(col(kpi.column).alias(kpi.value.lower()) for kpi in ordered_kpis),
        array_compact(codes_present).alias("codes_present"),
    )
