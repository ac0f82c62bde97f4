"""Compute the six live KPIs that track a representative's progress in the current cycle.

Each rule is defined once, as a transformation that adds a column to a wide account row. The single-KPI operators
apply it to stored values; `standing` and `build_scorecard` chain the transformations to use this run's values instead.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    equal_null,
    isnull,
    lit,
    replace,
    when,
)

from tierwright.domain import ACCOUNT_KEY, LIVE_KPIS, SNAPSHOT_KEY, Kpi
from tierwright.functions import campaigns, cycles, ladder
from tierwright.functions.money import to_money, coalesce_zero
from tierwright.operators import sales
from tierwright.operators.population import (
    LEDGER_ACCOUNT_KEY,
    normalize_accounts,
    per_worklist_row,
)
from tierwright.operators.settings import (
    with_campaign_end,
    with_inactivity_cutoff,
    with_rungs,
)
from tierwright.operators.skew import prefilter_by_keys
from tierwright.operators.snapshot import (
    filter_kpis,
    unpivot_to_snapshot,
    with_stored_kpis,
)

# The KPIs that a new invoice can affect.
SALES_KPIS = (Kpi.ACHIEVED_SALES, Kpi.ACHIEVED_TIER, Kpi.NEXT_TIER_GAP)


def prepare_queue(worklist: DataFrame) -> DataFrame:
    """Normalize worklist account numbers and add the open `campaign`, under which results are stored."""
    return normalize_accounts(worklist).withColumn("campaign", col("currcamp"))


def with_current_cycle(
    queue: DataFrame,
    invoices: DataFrame,
    market_params: DataFrame,
    run_date: date,
    once_each: bool = False,
) -> DataFrame:
    df = with_inactivity_cutoff(
        queue.distinct() if once_each else queue, market_params, run_date
    )
    accounts_to_check = queue.filter(cycles.may_depend_on_recent_purchase())
    df = sales.with_recent_purchase(
        df, invoices, market_params, run_date, asked=accounts_to_check
    )
    return df.withColumn(
        "current_cycle", cycles.current_cycle("cutoff", "bought_recently")
    )


def with_previous_cycle(df: DataFrame) -> DataFrame:
    return df.withColumn("previous_cycle", cycles.previous_cycle("current_cycle"))


def with_closed_sales(
    df: DataFrame, queue: DataFrame, campaign_sales: DataFrame
) -> DataFrame:
    """Add `closed_sales`. The aggregation uses `queue` directly, so it does not wait for the cycle computation."""
    return _restrict_closed_sales_to_cycle(
        _with_booked_sales(df, queue, campaign_sales)
    )


def _with_booked_sales(
    df: DataFrame, queue: DataFrame, campaign_sales: DataFrame
) -> DataFrame:
    return df.join(
        sales.closed_sales_in_window(queue, campaign_sales), LEDGER_ACCOUNT_KEY, "left"
    )


def _restrict_closed_sales_to_cycle(df: DataFrame) -> DataFrame:
    sales_in_cycle = when(
        ~cycles.is_cycle_restart("current_cycle"), col("closed_sales")
    )
    return df.withColumn("closed_sales", coalesce_zero(sales_in_cycle))


def with_open_sales(df: DataFrame, queue: DataFrame, invoices: DataFrame) -> DataFrame:
    joined = df.join(
        sales.open_campaign_sales(queue, invoices), sales.OPEN_CAMPAIGN_KEY, "left"
    )
    return joined.withColumn("open_sales", coalesce_zero("open_sales"))


def with_achieved_sales(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "achieved_sales", to_money(col("closed_sales") + col("open_sales"))
    )


def with_tier_progress(df: DataFrame, tier_ladder: DataFrame) -> DataFrame:
    """Add `achieved_tier` and `next_tier_gap` based on `achieved_sales` and the current cycle's tier thresholds."""
    progress_cols = {
        "achieved_tier": ladder.assign_tier("achieved_sales"),
        "next_tier_gap": ladder.gap_to_next_tier("achieved_sales"),
    }
    return with_rungs(df, tier_ladder, "current_cycle").withColumns(progress_cols)


def with_next_tier_date(df: DataFrame, calendar: DataFrame) -> DataFrame:
    remaining = cycles.remaining_campaigns("current_cycle")
    last_campaign = when(remaining == 0, col("currcamp")).otherwise(
        campaigns.shift("currcamp", remaining)
    )
    day_after = date_add("enddate", 1).cast("string")
    return with_campaign_end(df, calendar, last_campaign).withColumn(
        "next_tier_date", replace(day_after, lit("-"))
    )


def _with_cycle_sales(
    df: DataFrame, queue: DataFrame, campaign_sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    return with_achieved_sales(
        with_open_sales(with_closed_sales(df, queue, campaign_sales), queue, invoices)
    )


def _to_kpi_result(df: DataFrame, kpi: Kpi) -> DataFrame:
    return unpivot_to_snapshot(df, [kpi]).drop("kpi_cd")


@per_worklist_row
def current_cycle(
    worklist: DataFrame, invoices: DataFrame, market_params: DataFrame, run_date: date
) -> DataFrame:
    """Return each worklist row's evaluation cycle: a quarter, or a newcomer cycle for new or dormant accounts."""
    return _to_kpi_result(
        with_current_cycle(prepare_queue(worklist), invoices, market_params, run_date),
        Kpi.CURRENT_CYCLE,
    )


@per_worklist_row
def previous_cycle(worklist: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the cycle preceding each worklist row's stored cycle. Newcomers have no previous cycle."""
    df = with_stored_kpis(prepare_queue(worklist), snapshot, Kpi.CURRENT_CYCLE)
    return _to_kpi_result(with_previous_cycle(df), Kpi.PREVIOUS_CYCLE)


@per_worklist_row
def achieved_sales(
    worklist: DataFrame,
    snapshot: DataFrame,
    campaign_sales: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Return each worklist row's award sales for the stored cycle: closed campaigns plus the open one."""
    queue = prepare_queue(worklist)
    df = with_stored_kpis(queue, snapshot, Kpi.CURRENT_CYCLE)
    return _to_kpi_result(
        _with_cycle_sales(df, queue, campaign_sales, invoices), Kpi.ACHIEVED_SALES
    )


def _get_stored_tier_progress(
    worklist: DataFrame, snapshot: DataFrame, tier_ladder: DataFrame
) -> DataFrame:
    """Return worklist rows with tier progress computed from their stored cycle and sales."""
    df = with_stored_kpis(
        prepare_queue(worklist), snapshot, Kpi.CURRENT_CYCLE, Kpi.ACHIEVED_SALES
    )
    return with_tier_progress(df, tier_ladder)


@per_worklist_row
def achieved_tier(
    worklist: DataFrame, snapshot: DataFrame, tier_ladder: DataFrame
) -> DataFrame:
    """Return the tier that each worklist row's stored sales qualify for."""
    return _to_kpi_result(
        _get_stored_tier_progress(worklist, snapshot, tier_ladder), Kpi.ACHIEVED_TIER
    )


@per_worklist_row
def next_tier_gap(
    worklist: DataFrame, snapshot: DataFrame, tier_ladder: DataFrame
) -> DataFrame:
    """Return the gap between each worklist row's stored sales and the next tier threshold."""
    return _to_kpi_result(
        _get_stored_tier_progress(worklist, snapshot, tier_ladder), Kpi.NEXT_TIER_GAP
    )


@per_worklist_row
def next_tier_date(
    worklist: DataFrame, snapshot: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the day after each worklist row's current cycle ends, formatted as yyyyMMdd."""
    df = with_stored_kpis(prepare_queue(worklist), snapshot, Kpi.CURRENT_CYCLE)
    return _to_kpi_result(with_next_tier_date(df, calendar), Kpi.NEXT_TIER_DATE)


def standing(
    worklist: DataFrame,
    invoices: DataFrame,
    campaign_sales: DataFrame,
    tier_ladder: DataFrame,
    market_params: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return one worklist row per account with its recomputed cycle, sales, tier, gap and thresholds (`rungs`)."""
    queue = prepare_queue(worklist)
    df = with_current_cycle(queue, invoices, market_params, run_date, once_each=True)
    return with_tier_progress(
        _with_cycle_sales(df, queue, campaign_sales, invoices), tier_ladder
    )


def build_scorecard(standings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the remaining KPIs to the output of `standing` and return all six live KPIs per account."""
    df = with_next_tier_date(with_previous_cycle(standings), calendar)
    return df.select(*ACCOUNT_KEY, "campaign", *(kpi.column for kpi in LIVE_KPIS))


def postings_per_account(new_invoices: DataFrame) -> DataFrame:
    """Aggregate the `new_invoices` count and `last_posted` time by `LEDGER_ACCOUNT_KEY`, including unqueued accounts."""
    return new_invoices.groupBy(
        col("invoiceaccount").alias("ledger_number"), "dataset"
    ).agg(count("*").alias("new_invoices"), F.max("postedat").alias("last_posted"))


def touched_accounts(worklist: DataFrame, postings: DataFrame) -> DataFrame:
    """Inner join the deduplicated worklist with the output of `postings_per_account`."""
    return (
        prefilter_by_keys(prepare_queue(worklist), postings, LEDGER_ACCOUNT_KEY)
        .distinct()
        .join(postings, LEDGER_ACCOUNT_KEY)
    )


def with_ledger_sums(
    affected_accounts: DataFrame, campaign_sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Add the totals that `recompute_sales_kpis` needs from both ledgers. They do not depend on any stored KPI."""
    return with_open_sales(
        _with_booked_sales(affected_accounts, affected_accounts, campaign_sales),
        affected_accounts,
        invoices,
    )


def recompute_sales_kpis(
    affected_accounts: DataFrame,
    snapshot: DataFrame,
    campaign_sales: DataFrame,
    invoices: DataFrame,
    tier_ladder: DataFrame,
) -> DataFrame:
    """Recompute sales, tier and gap over the stored cycle for the output of `touched_accounts`.

    The ledgers are not read again if `with_ledger_sums` has already been applied.
    """
    df = with_stored_kpis(affected_accounts, snapshot, Kpi.CURRENT_CYCLE)
    if "closed_sales" in affected_accounts.columns:
        df = with_achieved_sales(_restrict_closed_sales_to_cycle(df))
    else:
        df = _with_cycle_sales(df, affected_accounts, campaign_sales, invoices)
    df = with_tier_progress(df, tier_ladder)
    return df.select(
        *ACCOUNT_KEY, "campaign", "new_invoices", *(kpi.column for kpi in SALES_KPIS)
    )


def snapshot_drift(scorecards: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the live KPIs that are missing from the snapshot or whose stored value differs from the scorecard."""
    computed = unpivot_to_snapshot(scorecards, LIVE_KPIS).selectExpr(
        *SNAPSHOT_KEY, "kpi_val_nr AS new_nr", "kpi_val_txt AS new_txt"
    )
    stored = filter_kpis(snapshot, *LIVE_KPIS).selectExpr(
        *SNAPSHOT_KEY,
        "kpi_val_nr AS old_nr",
        "kpi_val_txt AS old_txt",
        "true AS is_stored"
    )
    is_unchanged = equal_null("old_nr", "new_nr") & equal_null("old_txt", "new_txt")
    drift_kind = when(isnull("is_stored"), "missing").when(~is_unchanged, "changed")
    return (
        computed.join(stored, SNAPSHOT_KEY, "left")
        .select(
            *SNAPSHOT_KEY,
            drift_kind.alias("kind"),
            "old_nr",
            "old_txt",
            "new_nr",
            "new_txt"
        )
        .filter("kind IS NOT NULL")
    )
