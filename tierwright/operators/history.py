"""Lookups and point-in-time queries on the KPI history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tierwright.domain import (
    ACCOUNT_NUMBER_FIRST_KEY,
    MODEL_START,
    SNAPSHOT_KEY,
    Campaign,
    Kpi,
)
from tierwright.functions import campaigns
from tierwright.functions.columns import ColumnOrName, as_column, holds
from tierwright.operators.merge import latest_per_key
from tierwright.operators.snapshot import filter_kpis


def get_kpi_history(history: DataFrame, kpi: Kpi, output_col: str) -> DataFrame:
    """Return the history of one KPI, with `kpi_value` renamed to `output_col`."""
    return (
        filter_kpis(history, kpi)
        .drop("kpi_cd")
        .withColumnRenamed("kpi_value", output_col)
    )


def prior_note_column(kpi: Kpi) -> str:
    return f"prior_{kpi.column}_note"


def with_prior_notes(
    accounts: DataFrame, history: DataFrame, campaign: Campaign, *kpis: Kpi
) -> DataFrame:
    """Add the audit notes from the immediately preceding campaign. Notes are not carried forward across gaps."""
    note_cols = [
        F.max(when(col("kpi_cd") == kpi.value, col("kpi_log"))).alias(
            prior_note_column(kpi)
        )
        for kpi in kpis
    ]
    prior_rows = filter_kpis(history, *kpis).filter(
        col("campaign") == str(campaign - 1)
    )
    return accounts.join(
        prior_rows.groupBy(*ACCOUNT_NUMBER_FIRST_KEY).agg(*note_cols),
        ACCOUNT_NUMBER_FIRST_KEY,
        "left",
    )


def best_earlier_tiers(
    accounts: DataFrame,
    history: DataFrame,
    cutoff: Column,
    model_start: Campaign = MODEL_START,
) -> DataFrame:
    """Return each account's highest tier before the `cutoff` campaign as `best_earlier_tier`.

    Only campaigns at or after both `model_start` and the account's reappointment are considered.
    Campaigns are compared as strings. The "no campaign" sentinel in `reappcamp` sorts first and so sets no
    lower bound, while a null `reappcamp` or `cutoff` excludes all history.
    """
    campaign = col("campaign")
    tiers = get_kpi_history(history, Kpi.OFFICIAL_TIER, "tier").filter(
        campaign >= str(model_start)
    )
    return (
        tiers.join(accounts, ACCOUNT_NUMBER_FIRST_KEY)
        .filter((campaign >= col("reappcamp")) & (campaign < cutoff))
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .agg(F.max("tier").alias("best_earlier_tier"))
    )


def never_reached(tier: ColumnOrName) -> Column:
    """Return true if the account has never held this tier or a higher one. Requires a join with `best_earlier_tiers`."""
    return ~holds(col("best_earlier_tier") >= as_column(tier))


def kpi_as_of(history: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the latest row per account and KPI as of `campaign`. Nulls are not skipped, so cleared values stay cleared."""
    history_to_date = history.filter(
        campaigns.is_valid("campaign") & (col("campaign") <= str(campaign))
    )
    return latest_per_key(history_to_date, SNAPSHOT_KEY, ["campaign"])
