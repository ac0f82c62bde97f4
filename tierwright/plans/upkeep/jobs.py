"""Maintenance jobs that read tables from their output directory, falling back to the source directory.

Each job publishes all its tables atomically. Downstream jobs read them by using the output directory as their source.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwright import defaults
from tierwright.concurrency import map_concurrently
from tierwright.domain import ACCOUNT_KEY, Campaign
from tierwright.operators import erasure, rollover
from tierwright.operators.journal import with_layout
from tierwright.operators.population import mailplan_accounts
from tierwright.scratch import materialize
from tierwright.sources.outputs import PUBLISHED_SOURCES
from tierwright.sources.store import WriteMode, Store, filter_by_market, open_store
from tierwright.sources.tables import read_tables

# Store progress key that lists each rollover as [campaign, mail plan, market]. A null market means all markets.
_ROLLED_OVER_MARKER = "rolled_over"


def _open_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_names: Sequence[str]
) -> tuple[Store, dict[str, DataFrame]]:
    tables = [PUBLISHED_SOURCES[name] for name in table_names]
    store = open_store(
        spark,
        data_dir,
        out_dir,
        dict(zip(tables, read_tables(spark, data_dir, *table_names))),
    )
    return store, {table.name: store.read(table) for table in tables}


def account_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.ERASURE_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Erase removed representatives with no invoice since the cutoff, and report what was erased per table.

    Their rows are deleted from the account master, worklist and KPI tables. The ledgers only have their account numbers
    removed, which preserves sales totals. Nothing is published if a written table still contains these accounts. The
    source directory and earlier versions in the output directory retain the data until they are purged.
    """
    store, input_tables = _open_tables(
        spark, data_dir, out_dir, (*erasure.PERSONAL_DATA_TABLES, *erasure.LEDGERS)
    )
    input_tables["invoices"] = with_layout(input_tables["invoices"])
    due_accounts = materialize(
        erasure.due_accounts(
            input_tables["accounts"], input_tables["invoices"], cutoff
        ),
        "due-accounts",
    )
    cleaned = {
        replace(
            PUBLISHED_SOURCES[name], mode=WriteMode.REPLACE
        ): erasure.erase_accounts(df, name, due_accounts)
        for name, df in input_tables.items()
    }
    staged_dirs = dict(
        zip(
            cleaned,
            map_concurrently(
                spark, lambda table: store.write(table, cleaned[table]), cleaned
            ),
        )
    )
    staged_tables = {
        table.name: store.read_written(table, directory)
        for table, directory in staged_dirs.items()
    }
    staged_counts = materialize(erasure.census(staged_tables, due_accounts), "census")
    if violation := staged_counts.filter("due_rows > 0").first():
        raise RuntimeError(
            f"{violation.table_name} still holds due accounts of market {violation.dataset}"
        )
    store.publish(staged_dirs, erased_before=str(cutoff))
    return erasure.erasure_report(
        erasure.census(input_tables, due_accounts), staged_counts
    )


def campaign_rollover(
    spark: SparkSession,
    data_dir: str,
    campaign: str = defaults.CLOSING_CAMPAIGN,
    mailplan: str = defaults.NEXT_MAILPLAN,
    market: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Prepare a mail plan's review: book the campaign's invoices as sales and advance accounts to the next campaign.

    The rollover is recorded atomically with the tables, so a rerun never increments a market's tenure twice.
    Returns the state of every account.
    """
    closing_campaign = Campaign.parse(campaign)
    table_names = ("accounts", "worklist", "campaign_sales", "invoices", "org_units")
    store, tables = _open_tables(spark, data_dir, out_dir, table_names)
    accounts, worklist, campaign_sales, invoices, org_units = tables.values()
    target_tables = [PUBLISHED_SOURCES[name] for name in table_names[:3]]
    rollover_log = (
        store.progress.get(_ROLLED_OVER_MARKER)
        or Store(spark, data_dir).inherited(_ROLLED_OVER_MARKER)
        or []
    )
    completed_markets = [
        logged_market
        for *key, logged_market in rollover_log
        if key == [campaign, mailplan]
    ]
    if market not in completed_markets and None not in completed_markets:
        pending_accounts = filter_by_market(accounts, market).filter(
            ~col("dataset").isin(completed_markets)
        )
        closing_accounts = mailplan_accounts(
            pending_accounts, org_units, mailplan
        ).select(*ACCOUNT_KEY, "ledger_number")
        closing_accounts = materialize(closing_accounts, "closing-accounts")
        new_versions = (
            rollover.increment_tenure(accounts, closing_accounts),
            rollover.advance_worklist(worklist, closing_accounts, closing_campaign),
            rollover.rebook_sales(
                campaign_sales,
                filter_by_market(invoices, market),
                closing_accounts,
                closing_campaign,
            ),
        )
        store.publish(
            dict(zip(target_tables, new_versions)),
            **{_ROLLED_OVER_MARKER: [*rollover_log, [campaign, mailplan, market]]},
        )
    return rollover.rollover_state(*map(store.read, target_tables), closing_campaign)
