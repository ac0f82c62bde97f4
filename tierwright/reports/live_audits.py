"""Audits for accounts whose live KPIs are understated because of source data quality issues."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY, Kpi
from tierwright.functions import cycles, ladder
from tierwright.functions.columns import holds
from tierwright.functions.money import total
from tierwright.operators.live import prepare_queue
from tierwright.operators.sales import (
    filter_current_cycle_bookings,
    key_by_account,
    filter_open_campaign_invoices,
    recent_purchases,
)
from tierwright.operators.settings import with_rungs
from tierwright.operators.snapshot import with_stored_kpis


def false_dormancy_check(
    worklist: DataFrame,
    invoices: DataFrame,
    market_params: DataFrame,
    snapshot: DataFrame,
    run_date: date,
) -> DataFrame:
    """Find established accounts that are dormant according to `lastinvoice` but have a recent purchase.

    The dormancy rule uses `lastinvoice`. Unless it is corrected, the next refresh reclassifies these accounts as
    newcomers and the following reset removes their `official_tier`.
    """
    recent_buyers = (
        key_by_account(
            recent_purchases(invoices, market_params, run_date), "invoiceaccount"
        )
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .agg(
            F.max("cutoff").alias("cutoff"), F.max("invoicedate").alias("last_purchase")
        )
    )
    established = (
        prepare_queue(worklist)
        .filter(~holds(cycles.in_first_cycle()))
        .select(*ACCOUNT_NUMBER_FIRST_KEY, "lastinvoice")
        .distinct()
    )
    falsely_dormant = established.join(recent_buyers, ACCOUNT_NUMBER_FIRST_KEY).filter(
        "lastinvoice <= cutoff"
    )
    return with_stored_kpis(falsely_dormant, snapshot, Kpi.OFFICIAL_TIER).select(
        *ACCOUNT_KEY, "lastinvoice", "cutoff", "last_purchase", "official_tier"
    )


def padding_sales_check(
    worklist: DataFrame,
    snapshot: DataFrame,
    campaign_sales: DataFrame,
    invoices: DataFrame,
    tier_ladder: DataFrame,
) -> DataFrame:
    """Find queued accounts with sales in their stored cycle recorded under a differently padded account number.

    The live KPIs miss those sales, while a review counts them once they are booked. If `full_tier` differs from
    `achieved_tier`, the representative is being shown the wrong tier.
    """
    booked_sales = filter_current_cycle_bookings(campaign_sales, worklist).selectExpr(
        "dataset",
        "ledger_number AS filed_as",
        "campaign",
        "false AS is_open",
        "awardsales",
    )
    invoiced_sales = filter_open_campaign_invoices(invoices, worklist).selectExpr(
        "dataset",
        "ledger_number AS filed_as",
        "purpose AS campaign",
        "true AS is_open",
        "awardsales",
    )
    campaign_totals = (
        booked_sales.unionByName(invoiced_sales)
        .groupBy("filed_as", "dataset", "campaign", "is_open")
        .agg(F.sum("awardsales").alias("amount"))
    )
    queue = with_stored_kpis(
        prepare_queue(worklist).drop("campaign").distinct(), snapshot, Kpi.CURRENT_CYCLE
    )
    is_exact_match = col("filed_as") == col("ledger_number")
    account_totals = (
        key_by_account(campaign_totals, "filed_as")
        .join(
            queue.withColumn(
                "window_start", cycles.sales_window_start("current_cycle")
            ),
            ACCOUNT_NUMBER_FIRST_KEY,
        )
        .filter(
            "if(is_open, campaign = currcamp, campaign BETWEEN window_start AND lastcampend)"
        )
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "current_cycle")
        .agg(
            total(when(is_exact_match, col("amount"))).alias("achieved_sales"),
            total(when(~is_exact_match, col("amount"))).alias("missed_sales"),
        )
        .filter("missed_sales != 0")
    )
    return with_rungs(account_totals, tier_ladder, "current_cycle").select(
        *ACCOUNT_KEY,
        "achieved_sales",
        "missed_sales",
        ladder.assign_tier("achieved_sales").alias("achieved_tier"),
        ladder.assign_tier(col("achieved_sales") + col("missed_sales")).alias(
            "full_tier"
        ),
    )
