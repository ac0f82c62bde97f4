"""Runs that update the KPI snapshot and history. Each stage reads the store's current state and publishes once."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierwright.concurrency import map_concurrently
from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    HISTORY_KEY,
    LIVE_KPIS,
    REVIEW_KPIS,
    SNAPSHOT_KEY,
    Campaign,
    Kpi,
)
from tierwright.operators import live, review
from tierwright.operators.journal import filter_posted_after, filter_after_watermarks
from tierwright.operators.merge import filter_new_or_changed, require_unique_key
from tierwright.operators.population import mailplan_accounts
from tierwright.operators.sales import is_queued_campaign
from tierwright.operators.skew import fits_broadcast, prefilter_by_keys
from tierwright.operators.snapshot import unpivot_to_snapshot
from tierwright.scratch import materialize, new_scratch_path
from tierwright.sources.outputs import HISTORY, SNAPSHOT
from tierwright.sources.store import (
    ScopedUpsert,
    Store,
    Table,
    filter_by_market,
    open_store,
)
from tierwright.sources.tables import read_tables

STANDING_INPUTS = (
    "worklist",
    "invoices",
    "campaign_sales",
    "tier_ladder",
    "market_params",
)
REFRESH_INPUTS = (*STANDING_INPUTS, "campaign_calendar", "kpi_snapshot")
SALES_INPUTS = ("worklist", "invoices", "campaign_sales", "tier_ladder", "kpi_snapshot")
RESET_INPUTS = ("worklist", "kpi_snapshot", "kpi_history")
CLOSE_INPUTS = (
    "accounts",
    "org_units",
    "campaign_sales",
    "tier_ladder",
    "kpi_snapshot",
    "kpi_history",
)
CAMPAIGN_END_INPUTS = (*REFRESH_INPUTS, *CLOSE_INPUTS)


class NewSales(NamedTuple):
    """Accounts with invoices posted after a watermark, and the next watermark (None if there are no new invoices)."""

    touched: DataFrame
    next_mark: str | None


class KpiRun:
    """Source tables and a KPI store, optionally scoped to one market.

    The store is initialized from the source directory's snapshot and history, which are never modified. A single-market
    run tracks its own progress, and once the tables are stored it neither reads nor rewrites another market's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        inputs: Iterable[str],
        out_dir: str | None = None,
        market: str | None = None,
    ):
        table_names = list(dict.fromkeys(inputs))
        self._sources = dict(
            zip(table_names, read_tables(spark, data_dir, *table_names))
        )
        self._market = market
        initial_tables = {
            table: self._sources[table.name]
            for table in (SNAPSHOT, HISTORY)
            if table.name in table_names
        }
        self.store = open_store(spark, data_dir, out_dir, initial_tables, market)

    def source(self, name: str) -> DataFrame:
        return filter_by_market(self._sources[name], self._market)

    def snapshot(self) -> DataFrame:
        return self.store.read(SNAPSHOT)

    def history(self) -> DataFrame:
        return self.store.read(HISTORY)

    def require_unique_keys(self) -> None:
        def check_unique_key(table: Table) -> None:
            require_unique_key(self.store.read(table), table.key, table.name)

        map_concurrently(self.store.spark, check_unique_key, (SNAPSHOT, HISTORY))

    def scorecards(
        self, run_date: date, markets: Sequence[str] | None = None
    ) -> DataFrame:
        standings = live.standing(
            *(_filter_markets(self.source(name), markets) for name in STANDING_INPUTS),
            run_date,
        )
        return live.build_scorecard(standings, self.source("campaign_calendar"))

    def scorecards_by_market(
        self, markets: Sequence[str], run_date: date, campaign: Campaign
    ) -> dict[str, DataFrame]:
        """Precompute `end_campaign` scorecards for all markets with a pending refresh, in one pass over the ledgers."""
        run_name = _run_name(campaign, run_date)
        pending_markets = [
            market
            for market in markets
            if "refresh" not in self._finished_stages(run_name, market)
        ]
        return (
            _stage_by_market(
                self.scorecards(run_date, pending_markets),
                pending_markets,
                "scorecards",
            )
            if pending_markets
            else {}
        )

    def new_sales_by_market(
        self, markets: Sequence[str], initial_watermark: datetime
    ) -> dict[str, NewSales]:
        """Precompute the sales after each market's watermark for `refresh_sales`, in one pass over the ledgers."""
        if not markets:
            return {}
        watermarks = {
            market: self._mark(initial_watermark, market) for market in markets
        }
        worklist, invoices, campaign_sales = (
            _filter_markets(self.source(name), markets)
            for name in ("worklist", "invoices", "campaign_sales")
        )
        postings = materialize(
            live.postings_per_account(filter_after_watermarks(invoices, watermarks)),
            "new-postings",
        )
        next_watermarks = dict(
            postings.groupBy("dataset")
            .agg(F.max("last_posted").cast("string"))
            .collect()
        )
        affected_accounts = materialize(
            live.touched_accounts(worklist, postings), "touched-accounts"
        )
        sales_by_market = _stage_by_market(
            live.with_ledger_sums(affected_accounts, campaign_sales, invoices),
            markets,
            "touched-sales",
        )
        return {
            market: NewSales(sales_by_market[market], next_watermarks.get(market))
            for market in markets
        }

    def reset_rows(self) -> DataFrame:
        """Return the newcomer reset rows produced by the review between campaign closes."""
        return review.reset_newcomers(
            self.source("worklist").distinct(), self.snapshot(), *REVIEW_KPIS
        )

    def close_rows(self, campaign: Campaign, *mailplans: str) -> DataFrame:
        """Return the review rows for a campaign close. Mail plans share no accounts, so they can close in one pass."""
        return review.close_campaign(
            mailplan_accounts(
                self.source("accounts"), self.source("org_units"), *mailplans
            ),
            self.snapshot(),
            self.history(),
            self.source("campaign_sales"),
            self.source("tier_ladder"),
            campaign,
        )

    def record_live(
        self, wide_df: DataFrame, kpis: Sequence[Kpi] = LIVE_KPIS, **progress: Any
    ) -> DataFrame:
        """Upsert live KPIs from one wide row per account, and return the materialized wide rows."""
        wide_df = materialize(wide_df, "live-kpis")
        require_unique_key(wide_df, ACCOUNT_KEY, "live KPIs")
        self.store.publish({SNAPSHOT: unpivot_to_snapshot(wide_df, kpis)}, **progress)
        return wide_df

    def record_review(self, review_df: DataFrame, **progress: Any) -> DataFrame:
        """Atomically upsert review rows into the snapshot and history, and return the materialized rows.

        Rows with a null campaign are written to the snapshot only, since the history is keyed by campaign.
        """
        review_df = materialize(review_df, "review-kpis")
        require_unique_key(review_df, SNAPSHOT_KEY, "review KPIs")
        changes = {
            SNAPSHOT: ScopedUpsert(review.as_snapshot_rows(review_df), "kpi_cd"),
            HISTORY: ScopedUpsert(review_df.filter("campaign IS NOT NULL"), "campaign"),
        }
        self.store.publish(changes, **progress)
        return review_df

    def refresh_sales(
        self, initial_watermark: datetime, new_sales: NewSales | None = None
    ) -> DataFrame:
        """Refresh and return the accounts with invoices posted after the watermark, and advance the watermark."""
        watermark = self._mark(initial_watermark, self._market)
        invoices = self.source("invoices")
        affected_accounts, next_watermark = new_sales or self._new_sales(
            invoices, watermark
        )
        refreshed_df = live.recompute_sales_kpis(
            affected_accounts,
            self.snapshot(),
            self.source("campaign_sales"),
            invoices,
            self.source("tier_ladder"),
        )
        if next_watermark is None and self.store.holds(SNAPSHOT):
            return refreshed_df
        return self.record_live(
            refreshed_df,
            live.SALES_KPIS,
            **{self._own("posted_through"): next_watermark or str(watermark)},
        )

    def end_campaign(
        self,
        run_date: date,
        campaign: Campaign,
        mailplans: Sequence[str],
        scorecards: DataFrame | None = None,
    ) -> None:
        """Run the refresh, reset and close stages, skipping any that this run has already finished."""
        self.require_unique_keys()
        run_name = _run_name(campaign, run_date)
        finished_stages = self._finished_stages(run_name, self._market)

        def mark_finished(*stages: str) -> dict:
            finished_stages.extend(stages)
            return {
                self._own("campaign_end"): run_name,
                self._own("finished_stages"): finished_stages,
            }

        if "refresh" not in finished_stages:
            self.record_live(
                self.scorecards(run_date) if scorecards is None else scorecards,
                **mark_finished("refresh"),
            )
        if "reset" not in finished_stages:
            self.record_review(self.reset_rows(), **mark_finished("reset"))
        if pending_closes := {
            plan: f"close {plan}"
            for plan in mailplans
            if f"close {plan}" not in finished_stages
        }:
            self.record_review(
                self.close_rows(campaign, *pending_closes),
                **mark_finished(*pending_closes.values()),
            )

    def changes_since_source(self, closed_campaign: Campaign) -> DataFrame:
        """Return the stored rows that are new or changed relative to the source directory.

        History is compared only for campaigns a run could have written to: the closed campaign and the open ones.
        """
        queue = live.prepare_queue(self.source("worklist"))
        is_closed = col("campaign") == str(closed_campaign)
        is_open = ~is_closed & is_queued_campaign("campaign", queue, "currcamp")
        open_campaign_key = [*ACCOUNT_NUMBER_FIRST_KEY, "campaign"]

        def filter_affected_history(history: DataFrame) -> DataFrame:
            if not fits_broadcast(queue.select(*open_campaign_key)):
                # The queue is too large to broadcast as a prefilter, so read the open and closed campaigns in one scan.
                return history.filter(is_closed | is_open)
            resets = prefilter_by_keys(
                history.filter(is_open), queue, open_campaign_key
            )
            return history.filter(is_closed).unionByName(resets)

        snapshot_changes = filter_new_or_changed(
            self.snapshot(), self.source(SNAPSHOT.name), SNAPSHOT.key
        )
        history_changes = filter_new_or_changed(
            filter_affected_history(self.history()),
            filter_affected_history(self.source(HISTORY.name)),
            HISTORY.key,
        )
        return snapshot_changes.selectExpr(
            "'snapshot' AS store",
            *HISTORY_KEY,
            "kpi_val_nr AS kpi_value",
            "kpi_val_txt AS kpi_text",
        ).union(
            history_changes.selectExpr(
                "'history'", *HISTORY_KEY, "kpi_value", "kpi_log"
            )
        )

    def _own(self, entry: str) -> str:
        """Return the key of a store progress entry, scoped to this run's market."""
        return _market_entry_name(self._market, entry)

    def _mark(self, initial_watermark: datetime, market: str | None) -> datetime:
        watermarks = filter(
            None,
            map(
                self.store.progress.get,
                ("posted_through", _market_entry_name(market, "posted_through")),
            ),
        )
        return max(map(datetime.fromisoformat, watermarks), default=initial_watermark)

    def _new_sales(self, invoices: DataFrame, watermark: datetime) -> NewSales:
        postings = materialize(
            live.postings_per_account(filter_posted_after(invoices, watermark)),
            "new-postings",
        )
        (next_watermark,) = postings.select(F.max("last_posted").cast("string")).first()
        affected_accounts = materialize(
            live.touched_accounts(self.source("worklist"), postings), "touched-accounts"
        )
        return NewSales(affected_accounts, next_watermark)

    def _finished_stages(self, run_name: str, market: str | None) -> list[str]:
        """Return the finished stages. A single-market run can resume an all-market run, but not vice versa."""
        progress = self.store.progress
        started_per_market = any(
            entry.startswith("campaign_end of ") and progress[entry] == run_name
            for entry in progress
        )
        if market is None and started_per_market:
            raise ValueError(
                f"the end of {run_name} was begun market by market, and must be finished that way"
            )
        if progress.get(_market_entry_name(market, "campaign_end")) == run_name:
            return list(progress[_market_entry_name(market, "finished_stages")])
        return (
            list(progress["finished_stages"])
            if progress.get("campaign_end") == run_name
            else []
        )


def _run_name(campaign: Campaign, run_date: date) -> str:
    return f"{campaign} on {run_date}"


def _market_entry_name(market: str | None, entry: str) -> str:
    return entry if market is None else f"{entry} of {market}"


def _filter_markets(df: DataFrame, markets: Sequence[str] | None) -> DataFrame:
    return df if markets is None else df.filter(col("dataset").isin(*markets))


def _stage_by_market(
    df: DataFrame, markets: Sequence[str], table_name: str
) -> dict[str, DataFrame]:
    """Materialize `df` once into a staging table partitioned by market, so each market reads only its own files."""
    spark = df.sparkSession
    table = Table(table_name, df.schema, partition_by=("dataset",))
    staging_store = Store(spark, new_scratch_path(spark, table_name))
    staged_df = staging_store.read_written(table, staging_store.write(table, df))
    return {market: filter_by_market(staged_df, market) for market in markets}
