"""Track each account's tier progress and dormancy date from the invoice journal stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tierwright.domain import ACCOUNT_NUMBER_FIRST_KEY, Kpi
from tierwright.functions.accounts import dormant_from, normalize_account_number
from tierwright.functions.columns import holds
from tierwright.functions.money import to_money, total
from tierwright.operators import live, sales
from tierwright.operators.merge import union_all
from tierwright.operators.population import LEDGER_ACCOUNT_KEY
from tierwright.operators.settings import with_inactivity_limit
from tierwright.operators.snapshot import with_stored_kpis
from tierwright.sources.outputs import CLOSED_STANDING, LAST_PURCHASES, LIVE_TIERS
from tierwright.sources.store import Store
from tierwright.streaming.runner import upsert_batches


def track_tiers(
    invoices: DataFrame,
    worklist: DataFrame,
    snapshot: DataFrame,
    campaign_sales: DataFrame,
    tier_thresholds: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `LIVE_TIERS`: cycle sales, tier and next-tier gap for each queued account with an open-campaign invoice.

    Values that are static during a campaign (cycle and closed sales) are computed once and streamed into the same
    aggregation state as the invoices. A micro-batch's cost therefore depends only on its own rows, with no join to a
    large table. State is one row per account and open campaign, so a new worklist requires a new store.
    """
    if not store.holds(CLOSED_STANDING):
        queue_df = live.prepare_queue(worklist)
        baseline_df = with_stored_kpis(queue_df.distinct(), snapshot, Kpi.CURRENT_CYCLE)
        baseline_df = live.with_closed_sales(baseline_df, queue_df, campaign_sales)
        store.publish(
            {
                CLOSED_STANDING: baseline_df.withColumn(
                    "current_cycle", to_money("current_cycle")
                )
            }
        )
    baseline_df = store.spark.readStream.schema(CLOSED_STANDING.schema).parquet(
        *store.paths(CLOSED_STANDING)
    )
    open_invoices_df = sales.filter_open_campaign_invoices(
        invoices, store.read(CLOSED_STANDING)
    )
    open_sales_df = open_invoices_df.selectExpr(
        *LEDGER_ACCOUNT_KEY, "purpose AS currcamp", "awardsales", "true AS is_invoice"
    )
    baseline_aggs = [
        F.max(name).alias(name) for name in ("current_cycle", "closed_sales")
    ]
    totals_df = (
        union_all([open_sales_df, baseline_df])
        .groupBy(*sales.OPEN_CAMPAIGN_KEY)
        .agg(
            count("is_invoice").alias("open_invoices"),
            total("awardsales").alias("open_sales"),
            *baseline_aggs
        )
        .filter("open_invoices > 0 AND closed_sales IS NOT NULL")
        .withColumns(
            {
                "accountnumber": normalize_account_number("ledger_number"),
                "campaign": col("currcamp"),
            }
        )
    )
    tiers_df = live.with_tier_progress(
        live.with_achieved_sales(totals_df), tier_thresholds
    )
    return upsert_batches(tiers_df, store, LIVE_TIERS, every)


def track_last_purchases(
    invoices: DataFrame,
    market_params: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `LAST_PURCHASES`: each account's latest purchase and the date it would become dormant."""
    latest_df = (
        sales.dated_purchases(invoices)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .agg(F.max("invoicedate").alias("last_purchase"))
    )
    last_purchases_df = with_inactivity_limit(latest_df, market_params).withColumn(
        "dormant_from", dormant_from(col("last_purchase"), "limit_days")
    )
    return upsert_batches(last_purchases_df, store, LAST_PURCHASES, every)


def with_dormancy(last_purchases: DataFrame, run_date: date) -> DataFrame:
    """Add the `dormant` flag. It is computed at read time because accounts become dormant without any new invoice."""
    return last_purchases.withColumn(
        "dormant", holds(col("dormant_from") <= lit(run_date))
    )
