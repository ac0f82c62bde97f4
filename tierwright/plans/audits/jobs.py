"""Pre-close data quality checks and audits of past closes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwright.defaults import LAST_CLOSED_CAMPAIGN, LAST_REVIEW, RUN_DATE
from tierwright.domain import Campaign
from tierwright.operators.returns import allocate_returns
from tierwright.reports import audits, integrity, live_audits
from tierwright.sources.outputs import FINDINGS
from tierwright.sources.store import open_store
from tierwright.sources.tables import read_table, read_tables


def source_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every source row with an invalid reference or setting, and return counts by market and check."""
    tables = read_tables(spark, data_dir, *integrity.AUDITED_TABLES, market=market)
    store = open_store(spark, data_dir, out_dir)
    store.publish(
        {
            FINDINGS: integrity.run_integrity_checks(
                dict(zip(integrity.AUDITED_TABLES, tables))
            )
        }
    )
    return integrity.summarize_findings(store.read(FINDINGS))


def sales_reconciliation(
    spark: SparkSession,
    data_dir: str,
    last_closed: str = LAST_CLOSED_CAMPAIGN,
    market: str | None = None,
) -> DataFrame:
    """Find accounts and closed campaigns whose booked sales do not match the invoice journal."""
    tables = read_tables(spark, data_dir, "invoices", "campaign_sales", market=market)
    return audits.sales_reconciliation(*tables, Campaign.parse(last_closed))


def audit_note_check(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Find recorded tiers whose audit note cannot be parsed or does not match the qualified sales."""
    return audits.audit_note_check(read_table(spark, data_dir, "kpi_history", market))


def tier_override_check(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Find quarter-end tiers that are inconsistent with the recorded qualified sales, such as manual overrides."""
    return audits.tier_override_check(
        *read_tables(spark, data_dir, "kpi_history", "tier_ladder", market=market)
    )


def false_dormancy_check(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    market: str | None = None,
) -> DataFrame:
    """Find purchasing accounts that a refresh would treat as dormant because their recorded last invoice is stale."""
    tables = read_tables(
        spark,
        data_dir,
        "worklist",
        "invoices",
        "market_params",
        "kpi_snapshot",
        market=market,
    )
    return live_audits.false_dormancy_check(*tables, run_date)


def padding_sales_check(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Find sales and tiers missing from the live KPIs because a ledger pads the account number differently."""
    table_names = (
        "worklist",
        "kpi_snapshot",
        "campaign_sales",
        "invoices",
        "tier_ladder",
    )
    return live_audits.padding_sales_check(
        *read_tables(spark, data_dir, *table_names, market=market)
    )


def late_invoice_tier_changes(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Find quarterly tiers that depend on invoices posted after quarter end."""
    tables = read_tables(
        spark, data_dir, "invoices", "campaign_calendar", "tier_ladder", market=market
    )
    return audits.late_invoice_tier_changes(*tables)


def post_review_returns(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Find quarterly tiers that depend on sales returned in the next campaign."""
    return audits.post_review_returns(
        *read_tables(spark, data_dir, "invoices", "tier_ladder", market=market)
    )


def return_allocation(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Allocate each return to the earlier sales it reverses, so it can be charged to their original campaigns."""
    return allocate_returns(read_table(spark, data_dir, "invoices", market))


def review_audit_sample(
    spark: SparkSession,
    data_dir: str,
    campaign: str = LAST_REVIEW,
    per_stratum: int = 25,
    seed: int = 0,
    market: str | None = None,
) -> DataFrame:
    """Return a reproducible random sample of a review's tier assignments, stratified by market and tier."""
    history = read_table(spark, data_dir, "kpi_history", market)
    return audits.review_audit_sample(
        history, Campaign.parse(campaign), per_stratum, seed
    )
