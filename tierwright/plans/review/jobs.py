"""Campaign close jobs: dry runs of individual rules, full reviews that persist their results, and the backfill."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwright import defaults
from tierwright.defaults import CLOSING_CAMPAIGN, MAILPLAN
from tierwright.domain import MODEL_START, Campaign, Kpi
from tierwright.operators import population, review
from tierwright.operators.backfill import replay_closes
from tierwright.operators.sales import filter_campaign_range
from tierwright.plans.inputs import read_close_inputs
from tierwright.plans.kpi_runs import (
    CAMPAIGN_END_INPUTS,
    CLOSE_INPUTS,
    REFRESH_INPUTS,
    RESET_INPUTS,
    SALES_INPUTS,
    KpiRun,
)
from tierwright.sources.outputs import REPLAYED_HISTORY
from tierwright.sources.store import open_store
from tierwright.sources.tables import read_table, read_tables

MAX_MARKETS = 1000


def qualified_sales_close(
    spark: SparkSession,
    data_dir: str,
    campaign: str = CLOSING_CAMPAIGN,
    mailplan: str = MAILPLAN,
    market: str | None = None,
) -> DataFrame:
    """Return the qualified sales that a close would set or carry forward for each account."""
    inputs = read_close_inputs(
        spark,
        data_dir,
        mailplan,
        market,
        "kpi_snapshot",
        "kpi_history",
        "campaign_sales",
    )
    return review.qualified_sales_close(*inputs, Campaign.parse(campaign))


def tier_close(
    spark: SparkSession,
    data_dir: str,
    campaign: str = CLOSING_CAMPAIGN,
    mailplan: str = MAILPLAN,
    market: str | None = None,
) -> DataFrame:
    """Return the official tier that a close would assign or carry forward, given the stored qualified sales."""
    inputs = read_close_inputs(
        spark, data_dir, mailplan, market, "kpi_snapshot", "kpi_history", "tier_ladder"
    )
    return review.tier_close(*inputs, Campaign.parse(campaign))


def first_time_tier_close(
    spark: SparkSession,
    data_dir: str,
    campaign: str = CLOSING_CAMPAIGN,
    mailplan: str = MAILPLAN,
    market: str | None = None,
) -> DataFrame:
    """Return the first-time tier flags that a close would set or clear, given the stored tiers."""
    inputs = read_close_inputs(
        spark, data_dir, mailplan, market, "kpi_snapshot", "kpi_history"
    )
    return review.first_time_tier_close(*inputs, Campaign.parse(campaign))


def _reset_newcomer_kpi(
    spark: SparkSession, data_dir: str, market: str | None, kpi: Kpi
) -> DataFrame:
    worklist, snapshot = read_tables(
        spark, data_dir, "worklist", "kpi_snapshot", market=market
    )
    return review.reset_newcomers(worklist, snapshot, kpi).drop("kpi_cd")


def qualified_sales_reset(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return qualified sales of 0 for each new or reappointed account in the worklist."""
    return _reset_newcomer_kpi(spark, data_dir, market, Kpi.QUALIFIED_SALES)


def tier_reset(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the entry tier for each new or reappointed account in the worklist."""
    return _reset_newcomer_kpi(spark, data_dir, market, Kpi.OFFICIAL_TIER)


def first_time_tier_recalc(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return a cleared first-time tier flag for each worklist account that has one and is a newcomer again."""
    return _reset_newcomer_kpi(spark, data_dir, market, Kpi.FIRST_TIME_TIER)


def first_time_tier_manual(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Compute first-time tier flags for all worklist accounts between closes, to pick up manually set tiers."""
    tables = read_tables(
        spark, data_dir, "worklist", "kpi_snapshot", "kpi_history", market=market
    )
    return review.first_time_tier_manual(*tables)


def mailplan_population(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Report on each mail plan's accounts before a close: those due for review and those missing stored cycles."""
    tables = read_tables(
        spark, data_dir, "accounts", "org_units", "kpi_snapshot", market=market
    )
    return population.mailplan_population(*tables)


def campaign_review(
    spark: SparkSession,
    data_dir: str,
    campaign: str = CLOSING_CAMPAIGN,
    mailplan: str | None = MAILPLAN,
    market: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Close a campaign for a mail plan, write the results to the snapshot and history, and return them.

    With `mailplan=None`, skip the close and reset new and reappointed accounts instead. This is the mode that
    `reappointment_review` uses.
    """
    closing_campaign = Campaign.parse(campaign)
    run = KpiRun(
        spark,
        data_dir,
        RESET_INPUTS if mailplan is None else CLOSE_INPUTS,
        out_dir,
        market,
    )
    return run.record_review(
        run.reset_rows()
        if mailplan is None
        else run.close_rows(closing_campaign, mailplan)
    )


def reappointment_review(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Between closes, reset the review KPIs of new and reappointed accounts, store them, and return them."""
    return campaign_review(
        spark, data_dir, mailplan=None, market=market, out_dir=out_dir
    )


def campaign_review_mid_quarter(
    spark: SparkSession,
    data_dir: str,
    campaign: str = defaults.LAST_CLOSED_CAMPAIGN,
    mailplan: str = defaults.MID_QUARTER_MAILPLAN,
    market: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Close a campaign in which only graduating newcomers are reviewed, and return its history for all mail plans."""
    closing_campaign = Campaign.parse(campaign)
    run = KpiRun(spark, data_dir, CLOSE_INPUTS, out_dir, market)
    run.record_review(run.close_rows(closing_campaign, mailplan))
    return run.history().filter(col("campaign") == campaign)


def campaign_end_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    campaign: str = CLOSING_CAMPAIGN,
    mailplans: Sequence[str] = defaults.CLOSING_MAILPLANS,
    out_dir: str | None = None,
    market: str | None = None,
) -> DataFrame:
    """Run the full scheduled pipeline: refresh the live KPIs, reset newcomers, then close each mail plan.

    Each stage is checkpointed atomically with its output, so a restarted run skips completed stages.
    A single-market run has its own checkpoint. Pending closes share one pass over the tables.
    Returns the stored rows that differ from those in the source directory.
    """
    closing_campaign = Campaign.parse(campaign)
    run = KpiRun(spark, data_dir, CAMPAIGN_END_INPUTS, out_dir, market)
    run.end_campaign(run_date, closing_campaign, mailplans)
    return run.changes_since_source(closing_campaign)


def market_by_market_run(
    spark: SparkSession,
    data_dir: str,
    closing_markets: Sequence[str] = defaults.CLOSING_MARKETS,
    run_date: date = defaults.RUN_DATE,
    campaign: str = CLOSING_CAMPAIGN,
    mailplans: Sequence[str] = defaults.CLOSING_MAILPLANS,
    first_mark: datetime = defaults.LAST_REFRESH,
    out_dir: str | None = None,
) -> DataFrame:
    """Run each market's scheduled job for the day, sequentially and against the same stores.

    Closing markets get a `campaign_end_run`, and other worklist markets an `incremental_sales_refresh`. An interrupted
    market resumes independently of the others' progress. Returns the stored rows that differ from the source.

    The ledgers contain all markets, so the refresh aggregates are computed up front and split by market.
    Any step that reads or updates a stored KPI happens in the market's own run.
    """
    closing_campaign = Campaign.parse(campaign)
    out_dir = open_store(spark, data_dir, out_dir).root
    market_rows = (
        read_table(spark, data_dir, "worklist")
        .select("dataset")
        .distinct()
        .take(MAX_MARKETS + 1)
    )
    if len(market_rows) > MAX_MARKETS:
        raise ValueError(
            f"the worklist names more than {MAX_MARKETS} markets; run them together"
        )
    markets = sorted({*closing_markets, *(row.dataset for row in market_rows)})
    shared_run = KpiRun(
        spark, data_dir, REFRESH_INPUTS if closing_markets else SALES_INPUTS, out_dir
    )
    scorecards = shared_run.scorecards_by_market(
        closing_markets, run_date, closing_campaign
    )
    new_sales = shared_run.new_sales_by_market(
        [market for market in markets if market not in closing_markets], first_mark
    )
    for market in markets:
        if market in closing_markets:
            run = KpiRun(spark, data_dir, CAMPAIGN_END_INPUTS, out_dir, market)
            run.end_campaign(
                run_date, closing_campaign, mailplans, scorecards.get(market)
            )
        else:
            KpiRun(spark, data_dir, SALES_INPUTS, out_dir, market).refresh_sales(
                first_mark, new_sales[market]
            )
    return KpiRun(spark, data_dir, RESET_INPUTS, out_dir).changes_since_source(
        closing_campaign
    )


def review_backfill(
    spark: SparkSession,
    data_dir: str,
    first_campaign: str = str(MODEL_START),
    last_campaign: str = CLOSING_CAMPAIGN,
    campaigns_per_stage: int = 12,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the tier history by replaying every close from booked sales, store it, and return it.

    Each stage continues from the previous stage's stored output. An interrupted backfill resumes after its last
    completed stage, and a finished one can be extended by passing a later `last_campaign`.
    """
    first = Campaign.parse(first_campaign)
    last = Campaign.parse(last_campaign)
    if last < first or campaigns_per_stage < 1:
        raise ValueError(
            "a backfill needs at least one campaign, and at least one in each stage"
        )
    campaign_sales, tier_ladder = read_tables(
        spark, data_dir, "campaign_sales", "tier_ladder"
    )
    store = open_store(spark, data_dir, out_dir)
    if (
        replayed_from := store.progress.get("replayed_from", first_campaign)
    ) != first_campaign:
        raise ValueError(
            f"the backfill in {store.root} began with {replayed_from}; use another output folder"
        )

    booked_sales = filter_campaign_range(campaign_sales, first, last)
    checkpoint = store.progress.get("replayed_through")
    start = Campaign.parse(checkpoint) + 1 if checkpoint else first
    while start <= last:
        end = min(start + (campaigns_per_stage - 1), last)
        stage_history = replay_closes(
            booked_sales, tier_ladder, store.read(REPLAYED_HISTORY), start, end
        )
        store.publish(
            {REPLAYED_HISTORY: stage_history},
            replayed_from=first_campaign,
            replayed_through=str(end),
        )
        start = end + 1
    return filter_campaign_range(store.read(REPLAYED_HISTORY), first, last).drop(
        "best_tier"
    )
