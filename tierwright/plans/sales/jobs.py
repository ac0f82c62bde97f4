"""Exact and approximate reports on booked sales and the invoice journal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwright.defaults import LAST_REVIEW
from tierwright.domain import Campaign, parse_quarter_end
from tierwright.operators import journal
from tierwright.reports import estimates, sales
from tierwright.sources.outputs import BUYER_SKETCHES
from tierwright.sources.store import open_store
from tierwright.sources.tables import read_table, read_tables


def invoice_campaign_tags(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Enrich each invoice with the attributes of its booked campaign and the campaign that its date falls in."""
    return journal.invoice_campaign_tags(
        *read_tables(spark, data_dir, "invoices", "campaign_calendar", market=market)
    )


def trailing_sales(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Compute each account's rolling three-campaign sales for every campaign in which it had sales."""
    return sales.trailing_sales(read_table(spark, data_dir, "campaign_sales", market))


def sales_rollup(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Aggregate award sales and selling accounts by mail plan and campaign, with all subtotals per market."""
    return sales.sales_rollup(
        *read_tables(
            spark, data_dir, "campaign_sales", "accounts", "org_units", market=market
        )
    )


def org_sales_rollup(
    spark: SparkSession,
    data_dir: str,
    quarter_end: str = LAST_REVIEW,
    market: str | None = None,
) -> DataFrame:
    """Roll up active representatives and a quarter's sales through the sales organisation hierarchy."""
    tables = read_tables(
        spark, data_dir, "org_units", "accounts", "campaign_sales", market=market
    )
    return sales.org_sales_rollup(*tables, parse_quarter_end(quarter_end))


def unit_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 3, market: str | None = None
) -> DataFrame:
    """Rank the top sellers per org unit and quarter, for awards."""
    tables = read_tables(
        spark, data_dir, "campaign_sales", "accounts", "org_units", market=market
    )
    return sales.unit_leaderboard(*tables, places)


def newcomer_cohorts(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Report retention and sales over subsequent campaigns for each campaign's cohort of first-time sellers."""
    return sales.newcomer_cohorts(read_table(spark, data_dir, "campaign_sales", market))


def activity_spells(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return each account's active periods, showing its lapses and reactivations."""
    return sales.activity_spells(
        *read_tables(spark, data_dir, "invoices", "market_params", market=market)
    )


def tier_crossing_times(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Find the invoice with which each account first met each tier threshold in each quarter."""
    return sales.tier_crossing_times(
        *read_tables(spark, data_dir, "invoices", "tier_ladder", market=market)
    )


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    since: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Store a HyperLogLog sketch of each campaign's buyers, and estimate distinct buyers per period from the sketches.

    With `since`, only sketches for that campaign and later are recomputed; earlier ones are read from the store.
    """
    invoices = read_table(spark, data_dir, "invoices")
    if since is not None:
        invoices = invoices.filter(invoices["purpose"] >= str(Campaign.parse(since)))
    store = open_store(spark, data_dir, out_dir)
    store.publish({BUYER_SKETCHES: estimates.buyer_sketches(invoices)})
    return estimates.active_accounts(store.read(BUYER_SKETCHES))


def approx_purchase_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    market: str | None = None,
) -> DataFrame:
    """Estimate purchase amount percentiles per market and campaign."""
    return estimates.purchase_quantiles(
        read_table(spark, data_dir, "invoices", market), percentiles
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.002, market: str | None = None
) -> DataFrame:
    """Find heavy hitters: accounts with an outsized share of their market's invoices, such as house accounts."""
    return estimates.heavy_hitter_accounts(
        read_table(spark, data_dir, "invoices", market), share
    )
