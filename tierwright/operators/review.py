"""Review rules for the qualified sales, official tier and first-time tier KPIs.

A mail plan close computes them in that order, each from the previous one. Between closes, they are only
reset for accounts that have become newcomers. All inputs are first joined into one wide row per
account, so a full review shuffles each table once regardless of the number of rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    HISTORY_KEY,
    MODEL_START,
    Campaign,
    Kpi,
)
from tierwright.functions import ladder
from tierwright.functions.accounts import is_active
from tierwright.functions.changes import NullChangePolicy, changed
from tierwright.functions.columns import holds
from tierwright.functions.cycles import is_newcomer_cycle, is_review_due
from tierwright.functions.money import format_audit_note, to_money, coalesce_zero
from tierwright.operators.history import (
    best_earlier_tiers,
    never_reached,
    prior_note_column,
    with_prior_notes,
)
from tierwright.operators.live import prepare_queue
from tierwright.operators.population import per_worklist_row
from tierwright.operators.sales import review_window_sales
from tierwright.operators.settings import with_rungs
from tierwright.operators.snapshot import (
    has_row,
    presence_column,
    pivot_stored_kpis,
    with_stored_kpis,
)

# Initial KPI values for a newcomer until its first review.
NEWCOMER_VALUES = {
    Kpi.QUALIFIED_SALES: 0,
    Kpi.OFFICIAL_TIER: ladder.ENTRY_TIER,
    Kpi.FIRST_TIME_TIER: None,
}

_SALES_INPUTS = (Kpi.CURRENT_CYCLE, Kpi.QUALIFIED_SALES)
_TIER_INPUTS = (*_SALES_INPUTS, Kpi.PREVIOUS_CYCLE, Kpi.OFFICIAL_TIER)
_FIRST_TIME_INPUTS = (
    Kpi.CURRENT_CYCLE,
    Kpi.PREVIOUS_CYCLE,
    Kpi.OFFICIAL_TIER,
    Kpi.FIRST_TIME_TIER,
)


@dataclass(frozen=True)
class Decision:
    """A rule's result for a wide account row, recorded only where `emit` is true."""

    kpi: Kpi
    value: Column
    emit: Column
    note: Column | None = None


def apply_decisions(df: DataFrame, decisions: Sequence[Decision]) -> DataFrame:
    """Apply the decisions in order and return the emitted ones as history rows.

    An emitted value replaces the stored value for subsequent decisions. Values that are not emitted
    are not visible to them, as if each rule ran separately and its output was written before the next.
    """
    for decision in decisions:
        kpi = decision.kpi
        result_struct = struct(
            lit(kpi.value).alias("kpi_cd"),
            to_money(decision.value).alias("kpi_value"),
            lit(decision.note).cast("string").alias("kpi_log"),
        )
        emitted = col(_emitted_column(kpi))
        df = df.withColumn(_emitted_column(kpi), when(decision.emit, result_struct))
        if kpi.column in df.columns and decision is not decisions[-1]:
            is_emitted = emitted.isNotNull()
            effective_value = when(is_emitted, emitted["kpi_value"]).otherwise(
                col(kpi.column)
            )
            df = df.withColumns(
                {
                    kpi.column: effective_value,
                    presence_column(kpi): has_row(kpi) | is_emitted,
                }
            )
    results = array(*(_emitted_column(decision.kpi) for decision in decisions))
    long_df = df.select(*ACCOUNT_KEY, "campaign", inline(results)).filter(
        "kpi_cd IS NOT NULL"
    )
    return long_df.select(*HISTORY_KEY, "kpi_value", "kpi_log")


def _emitted_column(kpi: Kpi) -> str:
    return f"emitted_{kpi.column}"


def _apply_decision(df: DataFrame, decision: Decision) -> DataFrame:
    return apply_decisions(df, [decision]).drop("kpi_cd")


def _reviewed_or_carried(
    kpi: Kpi, campaign: Campaign, reviewed: Column, carried: Column, sales_col: str
) -> tuple[Column, Column]:
    """Return a KPI's value and audit note: reset for newcomers, recomputed when due, otherwise carried forward."""
    is_established = ~holds(is_newcomer_cycle("current_cycle"))
    is_due = is_review_due(campaign.ends_quarter)
    value = when(is_established, when(is_due, reviewed).otherwise(carried)).otherwise(
        NEWCOMER_VALUES[kpi]
    )
    note = when(
        is_established,
        when(is_due, format_audit_note(sales_col)).otherwise(
            col(prior_note_column(kpi))
        ),
    )
    return value, note


def qualified_sales_decision(campaign: Campaign) -> Decision:
    """Use the last three campaigns' sales when a review is due.

    Removed accounts are skipped if they have no sales in the window and their value is unchanged.
    """
    kpi = Kpi.QUALIFIED_SALES
    value, note = _reviewed_or_carried(
        kpi,
        campaign,
        coalesce_zero("window_sales"),
        coalesce_zero(kpi.column),
        "window_sales",
    )
    has_update = isnotnull("window_sales") | changed(
        kpi.column, value, NullChangePolicy.AS_MINUS_ONE
    )
    return Decision(
        kpi, value, has_row(Kpi.CURRENT_CYCLE) & (is_active() | has_update), note
    )


def tier_decision(campaign: Campaign) -> Decision:
    """Assign the tier from qualified sales when a review is due, allowing both upgrades and downgrades."""
    kpi = Kpi.OFFICIAL_TIER
    earned_tier = ladder.assign_tier("qualified_sales")
    value, note = _reviewed_or_carried(
        kpi, campaign, earned_tier, col(kpi.column), "qualified_sales"
    )
    has_any_input = reduce(or_, map(has_row, _TIER_INPUTS))
    return Decision(
        kpi,
        value,
        has_any_input
        & (is_active() | changed(kpi.column, value, NullChangePolicy.IGNORED)),
        note,
    )


def first_time_decision(campaign: Campaign) -> Decision:
    """Determine whether the official tier counts as a first-time tier.

    It always does for an account leaving a newcomer cycle. For other accounts, it does only at quarter
    end, if the tier has not been reached before.
    """
    kpi = Kpi.FIRST_TIME_TIER
    is_newcomer = is_newcomer_cycle("current_cycle")
    # `is_newcomer` is null for an unknown cycle: the account gets no new value, but keeps its stored one mid-quarter.
    is_first_time = is_newcomer_cycle("previous_cycle")
    if campaign.ends_quarter:
        is_first_time = is_first_time | never_reached("official_tier")
    value = when(~is_newcomer & is_first_time, col("official_tier"))
    if not campaign.ends_quarter:
        value = value.when(~holds(is_newcomer), col(kpi.column))
    has_cycles = has_row(Kpi.CURRENT_CYCLE) & has_row(Kpi.PREVIOUS_CYCLE)
    return Decision(kpi, value, has_cycles & changed(kpi.column, value))


def reset_decision(kpi: Kpi) -> Decision:
    """Reset a KPI to its initial value for newcomers. A null is emitted only if the stored value is non-null."""
    value = NEWCOMER_VALUES[kpi]
    emit = is_newcomer_cycle("current_cycle")
    return Decision(
        kpi, lit(value), emit & isnotnull(kpi.column) if value is None else emit
    )


def _get_closing_accounts(
    population: DataFrame, snapshot: DataFrame, campaign: Campaign, *kpis: Kpi
) -> DataFrame:
    """Join accounts to their stored KPIs. An inner join is safe because no rule emits for an account with none."""
    return population.join(
        pivot_stored_kpis(snapshot, *kpis), ACCOUNT_NUMBER_FIRST_KEY
    ).withColumn("campaign", lit(str(campaign)))


def _with_window_sales(
    df: DataFrame, campaign_sales: DataFrame, campaign: Campaign
) -> DataFrame:
    return df.join(
        review_window_sales(campaign_sales, campaign), ACCOUNT_NUMBER_FIRST_KEY, "left"
    )


def _with_review_ladder(df: DataFrame, tier_ladder: DataFrame) -> DataFrame:
    """Add the tier ladder for the cycle that just ended, since cycles have already advanced at close time."""
    return with_rungs(df, tier_ladder, coalesce("previous_cycle", "current_cycle"))


def _with_best_tier(
    df: DataFrame,
    population: DataFrame,
    history: DataFrame,
    campaign: Campaign,
    model_start: Campaign,
) -> DataFrame:
    """Add each account's highest prior tier at quarter end. Other closes do not read the tier history."""
    if not campaign.ends_quarter:
        return df
    best_tiers = best_earlier_tiers(
        population, history, lit(str(campaign)), model_start
    )
    return df.join(best_tiers, ACCOUNT_NUMBER_FIRST_KEY, "left")


def qualified_sales_close(
    population: DataFrame,
    snapshot: DataFrame,
    history: DataFrame,
    campaign_sales: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Compute or carry forward each account's qualified sales, with an audit note."""
    df = _with_window_sales(
        _get_closing_accounts(population, snapshot, campaign, *_SALES_INPUTS),
        campaign_sales,
        campaign,
    )
    df = with_prior_notes(df, history, campaign, Kpi.QUALIFIED_SALES)
    return _apply_decision(df, qualified_sales_decision(campaign))


def tier_close(
    population: DataFrame,
    snapshot: DataFrame,
    history: DataFrame,
    tier_ladder: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Assign each account's official tier from its stored qualified sales or carry it forward, with an audit note."""
    df = _with_review_ladder(
        _get_closing_accounts(population, snapshot, campaign, *_TIER_INPUTS),
        tier_ladder,
    )
    return _apply_decision(
        with_prior_notes(df, history, campaign, Kpi.OFFICIAL_TIER),
        tier_decision(campaign),
    )


def first_time_tier_close(
    population: DataFrame,
    snapshot: DataFrame,
    history: DataFrame,
    campaign: Campaign,
    model_start: Campaign = MODEL_START,
) -> DataFrame:
    """Record stored tiers that were reached for the first time, and clear stale first-time tiers."""
    df = _get_closing_accounts(population, snapshot, campaign, *_FIRST_TIME_INPUTS)
    df = _with_best_tier(df, population, history, campaign, model_start)
    return _apply_decision(df, first_time_decision(campaign))


def close_campaign(
    population: DataFrame,
    snapshot: DataFrame,
    history: DataFrame,
    campaign_sales: DataFrame,
    tier_ladder: DataFrame,
    campaign: Campaign,
    model_start: Campaign = MODEL_START,
) -> DataFrame:
    """Apply all three close rules in a single query plan and return history rows."""
    df = _get_closing_accounts(
        population, snapshot, campaign, *_TIER_INPUTS, Kpi.FIRST_TIME_TIER
    )
    df = _with_window_sales(df, campaign_sales, campaign)
    df = with_prior_notes(df, history, campaign, Kpi.QUALIFIED_SALES, Kpi.OFFICIAL_TIER)
    df = _with_best_tier(df, population, history, campaign, model_start)
    decisions = [
        qualified_sales_decision(campaign),
        tier_decision(campaign),
        first_time_decision(campaign),
    ]
    return apply_decisions(_with_review_ladder(df, tier_ladder), decisions)


@per_worklist_row
def reset_newcomers(worklist: DataFrame, snapshot: DataFrame, *kpis: Kpi) -> DataFrame:
    """Return history rows that reset the KPIs for each worklist row of a new or reappointed account."""
    kpis_to_clear = [kpi for kpi in kpis if NEWCOMER_VALUES[kpi] is None]
    newcomers = pivot_stored_kpis(snapshot, Kpi.CURRENT_CYCLE, *kpis_to_clear).filter(
        is_newcomer_cycle("current_cycle")
    )
    return apply_decisions(
        prepare_queue(worklist).join(newcomers, ACCOUNT_NUMBER_FIRST_KEY),
        [reset_decision(kpi) for kpi in kpis],
    )


@per_worklist_row
def first_time_tier_manual(
    worklist: DataFrame,
    snapshot: DataFrame,
    history: DataFrame,
    model_start: Campaign = MODEL_START,
) -> DataFrame:
    """Between closes, record manually set tiers reached for the first time, and clear the KPI for newcomers."""
    kpi = Kpi.FIRST_TIME_TIER
    queue = prepare_queue(worklist)
    best_tiers = best_earlier_tiers(
        queue.drop("campaign"), history, col("lastcampend"), model_start
    )
    df = with_stored_kpis(queue, snapshot, Kpi.CURRENT_CYCLE, Kpi.OFFICIAL_TIER, kpi)
    first_time_tier = when(
        never_reached("official_tier"), col("official_tier")
    ).otherwise(col(kpi.column))
    value = when(~holds(is_newcomer_cycle("current_cycle")), first_time_tier)
    return _apply_decision(
        df.join(best_tiers, ACCOUNT_NUMBER_FIRST_KEY, "left"),
        Decision(kpi, value, changed(kpi.column, value)),
    )


def as_snapshot_rows(review_rows: DataFrame) -> DataFrame:
    """Convert review results to the snapshot schema. The audit note is stored only in the history."""
    return review_rows.selectExpr(
        *ACCOUNT_KEY,
        "kpi_cd",
        "kpi_value AS kpi_val_nr",
        "CAST(NULL AS string) AS kpi_val_txt",
        "campaign",
    )
