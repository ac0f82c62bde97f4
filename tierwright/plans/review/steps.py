"""Intermediate review results, for validating a close before it runs or explaining it afterwards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierwright.defaults import CLOSING_CAMPAIGN, MAILPLAN
from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY, Campaign, Kpi
from tierwright.functions import cycles, money
from tierwright.functions.changes import NullChangePolicy, changed
from tierwright.functions.columns import holds
from tierwright.operators import history as past
from tierwright.operators import population, sales
from tierwright.operators.merge import union_all
from tierwright.operators.snapshot import with_required_kpis, pivot_stored_kpis
from tierwright.plans.inputs import read_close_inputs
from tierwright.plans.kpi_runs import CLOSE_INPUTS, RESET_INPUTS, KpiRun
from tierwright.sources.tables import read_table, read_tables


def review_due(
    spark: SparkSession,
    data_dir: str,
    campaign: str = CLOSING_CAMPAIGN,
    mailplan: str = MAILPLAN,
) -> DataFrame:
    """Flag whether each account in a mail plan has the tenure for a review at this close."""
    (accounts,) = read_close_inputs(spark, data_dir, mailplan, None)
    is_due = holds(cycles.is_review_due(Campaign.parse(campaign).ends_quarter))
    return accounts.select(*ACCOUNT_KEY, "loatoassign", is_due.alias("is_due"))


def kpi_require(
    spark: SparkSession, data_dir: str, mailplan: str = MAILPLAN
) -> DataFrame:
    """Return a mail plan's accounts that have both cycle rows required to compute the first-time tier flag."""
    accounts, snapshot = read_close_inputs(
        spark, data_dir, mailplan, None, "kpi_snapshot"
    )
    accounts_with_cycles = with_required_kpis(
        accounts, snapshot, Kpi.CURRENT_CYCLE, Kpi.PREVIOUS_CYCLE
    )
    return accounts_with_cycles.select(*ACCOUNT_KEY, "current_cycle", "previous_cycle")


def newcomer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worklist rows that the newcomer resets apply to."""
    newcomers = population.newcomer_accounts(
        *read_tables(spark, data_dir, "worklist", "kpi_snapshot")
    )
    return newcomers.select(*ACCOUNT_KEY, "currcamp", "loatoassign")


def audit_note(
    spark: SparkSession, data_dir: str, campaign: str = CLOSING_CAMPAIGN
) -> DataFrame:
    """Return each account's sales in the three-campaign review window, with the corresponding audit note."""
    window_sales = sales.review_window_sales(
        read_table(spark, data_dir, "campaign_sales"), Campaign.parse(campaign)
    )
    return window_sales.select(
        *ACCOUNT_KEY,
        "window_sales",
        money.format_audit_note("window_sales").alias("kpi_log")
    )


def prior_campaign_lookup(
    spark: SparkSession,
    data_dir: str,
    campaign: str = CLOSING_CAMPAIGN,
    mailplan: str = MAILPLAN,
) -> DataFrame:
    """Return the audit notes that a mail plan's accounts carry forward at this close unless they are reviewed."""
    accounts, history = read_close_inputs(
        spark, data_dir, mailplan, None, "kpi_history"
    )
    note_kpis = (Kpi.QUALIFIED_SALES, Kpi.OFFICIAL_TIER)
    accounts_with_notes = past.with_prior_notes(
        accounts, history, Campaign.parse(campaign), *note_kpis
    )
    return accounts_with_notes.select(
        *ACCOUNT_KEY, *map(past.prior_note_column, note_kpis)
    )


def never_reached_before(
    spark: SparkSession, data_dir: str, campaign: str = CLOSING_CAMPAIGN
) -> DataFrame:
    """Return accounts whose stored tier exceeds every tier that counts as reached before the campaign."""
    accounts, snapshot, history = read_tables(
        spark, data_dir, "accounts", "kpi_snapshot", "kpi_history"
    )
    accounts = population.normalize_accounts(accounts)
    best_tiers = past.best_earlier_tiers(
        accounts, history, lit(str(Campaign.parse(campaign)))
    )
    current_tiers = with_required_kpis(accounts, snapshot, Kpi.OFFICIAL_TIER).filter(
        "official_tier IS NOT NULL"
    )
    first_time_tiers = current_tiers.join(
        best_tiers, ACCOUNT_NUMBER_FIRST_KEY, "left"
    ).filter(past.never_reached("official_tier"))
    return first_time_tiers.select(*ACCOUNT_KEY, "official_tier", "best_earlier_tier")


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose stored achieved tier differs from their official tier.

    `both_known` indicates whether the tiers still differ when changes to or from null are ignored. A close
    applies this check before recording the tier of a removed account.
    """
    old, new = Kpi.OFFICIAL_TIER, Kpi.ACHIEVED_TIER
    changes = pivot_stored_kpis(
        read_table(spark, data_dir, "kpi_snapshot"), old, new
    ).filter(changed(old.column, new.column))
    both_known = changed(old.column, new.column, NullChangePolicy.IGNORED).alias(
        "both_known"
    )
    return changes.select(*ACCOUNT_KEY, old.column, new.column, both_known)


def review_union(
    spark: SparkSession,
    data_dir: str,
    campaign: str = CLOSING_CAMPAIGN,
    mailplan: str = MAILPLAN,
) -> DataFrame:
    """Dry-run a close and a reset, and return the union of the rows that each would write."""
    run = KpiRun(spark, data_dir, (*CLOSE_INPUTS, *RESET_INPUTS))
    closing_campaign = Campaign.parse(campaign)
    results_by_kind = {
        "close": run.close_rows(closing_campaign, mailplan),
        "reset": run.reset_rows(),
    }
    return union_all(
        [
            df.withColumn("review_kind", lit(kind))
            for kind, df in results_by_kind.items()
        ]
    )
