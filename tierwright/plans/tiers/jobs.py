"""Tier history reports, account lists for the next review, and tools for tuning tier thresholds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwright.defaults import LAST_REVIEW, PRIOR_REVIEW, RUN_DATE
from tierwright.domain import Campaign, parse_quarter_end
from tierwright.operators import history, live
from tierwright.plans.kpi_runs import STANDING_INPUTS
from tierwright.reports import planning, tier_history
from tierwright.sources.tables import read_table, read_tables


def kpi_as_of(
    spark: SparkSession,
    data_dir: str,
    campaign: str = PRIOR_REVIEW,
    market: str | None = None,
) -> DataFrame:
    """Return the review KPIs as of the end of a past campaign, for an audit or to restore a snapshot."""
    return history.kpi_as_of(
        read_table(spark, data_dir, "kpi_history", market), Campaign.parse(campaign)
    )


def tier_distribution(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Aggregate accounts and qualified sales by market, campaign and official tier."""
    return tier_history.tier_distribution(
        read_table(spark, data_dir, "kpi_history", market)
    )


def tier_migration(
    spark: SparkSession,
    data_dir: str,
    last_review: str = LAST_REVIEW,
    market: str | None = None,
) -> DataFrame:
    """Report promotions, demotions and exits between consecutive quarter-end reviews."""
    kpi_history = read_table(spark, data_dir, "kpi_history", market)
    return tier_history.tier_migration(kpi_history, parse_quarter_end(last_review))


def tier_mix_projection(
    spark: SparkSession,
    data_dir: str,
    last_review: str = LAST_REVIEW,
    quarters: int = 12,
    market: str | None = None,
) -> DataFrame:
    """Forecast the number of accounts per tier in future quarters, for budgeting rewards."""
    kpi_history = read_table(spark, data_dir, "kpi_history", market)
    return tier_history.tier_mix_projection(
        kpi_history, parse_quarter_end(last_review), quarters
    )


def tier_spells(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return each account's tier history as validity intervals."""
    return tier_history.tier_spells(read_table(spark, data_dir, "kpi_history", market))


def tier_milestones(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return every campaign in which an account reached a new highest tier."""
    return tier_history.tier_milestones(
        *read_tables(spark, data_dir, "kpi_history", "accounts", market=market)
    )


def sales_by_tier_held(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Aggregate invoiced sales by campaign and the official tier that the accounts held at the time."""
    return tier_history.sales_by_tier_held(
        *read_tables(spark, data_dir, "invoices", "kpi_history", market=market)
    )


def near_next_tier(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    calls: int = 10,
    market: str | None = None,
) -> DataFrame:
    """Build a call list per org unit of the active representatives closest to their next tier."""
    table_names = (*STANDING_INPUTS, "accounts", "org_units")
    *inputs, accounts, org_units = read_tables(
        spark, data_dir, *table_names, market=market
    )
    return planning.near_next_tier(
        live.standing(*inputs, run_date), accounts, org_units, calls
    )


def demotion_risk(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    market: str | None = None,
) -> DataFrame:
    """Return active representatives at risk of demotion, with their sales shortfall and deadline."""
    table_names = (*STANDING_INPUTS, "kpi_snapshot", "campaign_calendar")
    *inputs, snapshot, calendar = read_tables(
        spark, data_dir, *table_names, market=market
    )
    return planning.demotion_risk(live.standing(*inputs, run_date), snapshot, calendar)


def ladder_what_if(
    spark: SparkSession,
    data_dir: str,
    quarter_end: str = LAST_REVIEW,
    percents: Sequence[int] = (80, 90, 110, 125),
    market: str | None = None,
) -> DataFrame:
    """Count the accounts that would have changed tier in a quarter with lower or higher thresholds."""
    tables = read_tables(
        spark, data_dir, "campaign_sales", "tier_ladder", market=market
    )
    return planning.ladder_what_if(*tables, parse_quarter_end(quarter_end), percents)


def ladder_calibration(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Compute the thresholds that would have put the target share of sellers in each tier, per past quarter."""
    return planning.ladder_calibration(
        read_table(spark, data_dir, "campaign_sales", market)
    )


def ladder_optimization(
    spark: SparkSession,
    data_dir: str,
    quarter_end: str = LAST_REVIEW,
    tolerance_percent: int = 10,
    market: str | None = None,
) -> DataFrame:
    """Find thresholds for each market that meet the target tier mix with the fewest demotions."""
    tables = read_tables(
        spark, data_dir, "campaign_sales", "tier_ladder", "kpi_snapshot", market=market
    )
    return planning.optimize_tier_thresholds(
        *tables, parse_quarter_end(quarter_end), tolerance_percent=tolerance_percent
    )
