"""Jobs that compute the live KPIs, individually from stored values or together from source tables, and refresh them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierwright.defaults import LAST_REFRESH, RUN_DATE
from tierwright.operators import live, snapshot
from tierwright.plans.kpi_runs import (
    REFRESH_INPUTS,
    SALES_INPUTS,
    STANDING_INPUTS,
    KpiRun,
)
from tierwright.sources.outputs import SNAPSHOT
from tierwright.sources.store import Store
from tierwright.sources.tables import read_table, read_tables


def current_cycle(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    market: str | None = None,
) -> DataFrame:
    """Return each queued account's evaluation cycle: a quarter, or a newcomer cycle for new or dormant accounts."""
    tables = read_tables(
        spark, data_dir, "worklist", "invoices", "market_params", market=market
    )
    return live.current_cycle(*tables, run_date)


def previous_cycle(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return each queued account's most recently completed cycle."""
    return live.previous_cycle(
        *read_tables(spark, data_dir, "worklist", "kpi_snapshot", market=market)
    )


def achieved_sales(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return each queued account's award sales to date in its stored cycle."""
    tables = read_tables(
        spark,
        data_dir,
        "worklist",
        "kpi_snapshot",
        "campaign_sales",
        "invoices",
        market=market,
    )
    return live.achieved_sales(*tables)


def achieved_tier(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the tier each queued account qualifies for based on its stored sales."""
    return live.achieved_tier(
        *read_tables(
            spark, data_dir, "worklist", "kpi_snapshot", "tier_ladder", market=market
        )
    )


def next_tier_gap(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the additional sales each queued account needs to reach the next tier threshold."""
    return live.next_tier_gap(
        *read_tables(
            spark, data_dir, "worklist", "kpi_snapshot", "tier_ladder", market=market
        )
    )


def next_tier_date(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the start date of each queued account's next tier."""
    tables = read_tables(
        spark, data_dir, "worklist", "kpi_snapshot", "campaign_calendar", market=market
    )
    return live.next_tier_date(*tables)


def account_scorecard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    market: str | None = None,
) -> DataFrame:
    """Compute all six live KPIs from the source tables alone, returning one row per queued account."""
    *inputs, calendar = read_tables(
        spark, data_dir, *STANDING_INPUTS, "campaign_calendar", market=market
    )
    return live.build_scorecard(live.standing(*inputs, run_date), calendar)


def live_kpi_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    market: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute and upsert the live KPIs of all queued accounts, and return the full snapshot."""
    run = KpiRun(spark, data_dir, REFRESH_INPUTS, out_dir, market)
    run.record_live(run.scorecards(run_date))
    return Store(spark, run.store.root).read(SNAPSHOT)


def snapshot_drift(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    market: str | None = None,
) -> DataFrame:
    """Dry-run `live_kpi_refresh`: return the KPIs it would insert or update, with old and new values."""
    run = KpiRun(spark, data_dir, REFRESH_INPUTS, market=market)
    return live.snapshot_drift(run.scorecards(run_date), run.snapshot())


def incremental_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    initial_watermark: datetime = LAST_REFRESH,
    out_dir: str | None = None,
    market: str | None = None,
) -> DataFrame:
    """Refresh the sales, tier and gap KPIs only for accounts with newly posted invoices, and return those accounts.

    An invoice is new if it was posted after the store's watermark (or `initial_watermark` if there is none), so
    late-arriving invoices are picked up regardless of invoice date. The watermark is committed atomically with the
    snapshot. A market that is refreshed separately has its own watermark.
    """
    return KpiRun(spark, data_dir, SALES_INPUTS, out_dir, market).refresh_sales(
        initial_watermark
    )


def kpi_pivot(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Pivot the snapshot to one wide row per account, distinguishing missing KPIs from null values."""
    return snapshot.kpi_pivot(read_table(spark, data_dir, "kpi_snapshot", market))
