"""Reports on account sales and purchases, over time and across the sales organisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    first,
    grouping,
    lag,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    MODEL_START,
    UNIT_KEY,
    Campaign,
)
from tierwright.functions import campaigns
from tierwright.functions.accounts import is_active, is_open_unit
from tierwright.functions.cycles import CYCLE_LENGTH
from tierwright.functions.money import to_money, total
from tierwright.operators import sales
from tierwright.operators.hierarchy import unit_ancestors
from tierwright.operators.merge import union_all
from tierwright.operators.population import accounts_in_units
from tierwright.operators.ranking import (
    amount_distribution,
    running_totals,
    top_per_group,
    deduplicate_in_groups,
)
from tierwright.operators.settings import ladder_rungs, with_inactivity_limit
from tierwright.operators.skew import HotKeys, join_lookup
from tierwright.scratch import materialize


def trailing_sales(campaign_sales: DataFrame) -> DataFrame:
    """Compute the rolling three-campaign total a review would use, for each account and campaign with sales."""
    window = (
        Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .orderBy("campaign_index")
        .rangeBetween(1 - CYCLE_LENGTH, 0)
    )
    return sales.sales_per_campaign(campaign_sales).select(
        *ACCOUNT_KEY,
        campaigns.label("campaign_index").alias("campaign"),
        col("amount").alias("campaign_amount"),
        to_money(F.sum("amount").over(window)).alias("trailing_amount"),
        count("*").over(window).cast("int").alias("campaigns_with_rows"),
    )


def sales_rollup(
    campaign_sales: DataFrame, accounts: DataFrame, org_units: DataFrame
) -> DataFrame:
    """Aggregate award sales and exact counts of selling accounts by mail plan and campaign, with all subtotals.

    Each account's first campaign is flagged, so subtotals across campaigns can count flags and avoid a
    distinct aggregation.
    """
    mail_plans = accounts_in_units(accounts, org_units).select(*ACCOUNT_KEY, "mailplan")
    is_first = (
        row_number().over(
            Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY).orderBy("campaign_index")
        )
        == 1
    )
    base_totals = (
        sales.sales_per_campaign(campaign_sales)
        .withColumn("is_first", is_first)
        .join(mail_plans, ACCOUNT_NUMBER_FIRST_KEY, "left")
        .groupBy("dataset", "mailplan", "campaign_index")
        .agg(
            F.sum("amount").alias("amount"),
            count("*").alias("sellers"),
            count_if("is_first").alias("entrants"),
        )
    )
    levels = [["mailplan", "campaign_index"], ["mailplan"], ["campaign_index"], []]
    cube = base_totals.groupingSets(
        [["dataset", *level] for level in levels],
        "dataset",
        "mailplan",
        "campaign_index",
    ).agg(
        (grouping("mailplan") == 1).alias("all_plans"),
        (grouping("campaign_index") == 1).alias("all_campaigns"),
        total("amount").alias("award_sales"),
        F.sum("sellers").alias("sellers"),
        F.sum("entrants").alias("entrants"),
    )
    return cube.select(
        "dataset",
        "all_plans",
        "mailplan",
        "all_campaigns",
        campaigns.label("campaign_index").alias("campaign"),
        "award_sales",
        when(col("all_campaigns"), col("entrants"))
        .otherwise(col("sellers"))
        .alias("account_count"),
    )


def org_sales_rollup(
    org_units: DataFrame,
    accounts: DataFrame,
    campaign_sales: DataFrame,
    quarter_end: Campaign,
) -> DataFrame:
    """Roll up unit counts, active accounts and one quarter's sales over each org unit and its descendants.

    Accounts are pre-aggregated per unit, so only the unit totals are joined to the hierarchy.
    """
    unit_totals = (
        accounts_in_units(accounts, org_units)
        .join(
            sales.sales_in_quarter(campaign_sales, quarter_end),
            ACCOUNT_NUMBER_FIRST_KEY,
            "left",
        )
        .groupBy(*UNIT_KEY)
        .agg(count_if(is_active()).alias("active"), F.sum("amount").alias("amount"))
    )
    return (
        unit_ancestors(org_units)
        .join(unit_totals, UNIT_KEY, "left")
        .groupBy(
            "dataset",
            col("ancestor_level").alias("unitlevel"),
            col("ancestor_code").alias("levelcode"),
        )
        .agg(
            count("*").cast("int").alias("unit_count"),
            coalesce(F.sum("active"), lit(0)).alias("active_accounts"),
            total("amount").alias("award_sales"),
        )
    )


def unit_leaderboard(
    campaign_sales: DataFrame, accounts: DataFrame, org_units: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` sellers per open unit and quarter, including ties, with their market-wide rank.

    Only distinct amounts are ranked. The ranks are then joined back to the accounts, so a tie of any size stays
    distributed across tasks instead of causing skew.
    """
    unit_accounts = accounts_in_units(
        accounts, org_units.filter(is_open_unit())
    ).select(*UNIT_KEY, "accountnumber")
    sellers = (
        sales.sales_per_quarter(campaign_sales)
        .filter("amount > 0")
        .join(unit_accounts, ACCOUNT_NUMBER_FIRST_KEY)
    )
    sellers = materialize(sellers, "sellers")
    unit_cols = [*UNIT_KEY, "quarter_end"]
    market_cols = ["dataset", "quarter_end"]
    top_amounts = top_per_group(
        sellers.groupBy(*unit_cols, "amount").count(),
        unit_cols,
        [desc("amount")],
        top_n,
    )
    num_ahead = F.sum("count").over(
        Window.partitionBy(*unit_cols).orderBy(desc("amount"))
    ) - col("count")
    ranks = top_amounts.withColumn("place", num_ahead + 1).filter(col("place") <= top_n)
    ranks = materialize(
        ranks.join(
            amount_distribution(sellers, market_cols, "amount"),
            [*market_cols, "amount"],
        ),
        "podium",
    )
    return join_lookup(sellers, ranks, [*unit_cols, "amount"]).select(
        "dataset",
        campaigns.quarter_label("quarter_end").alias("period"),
        "accountnumber",
        "unitlevel",
        "levelcode",
        col("amount").alias("award_sales"),
        col("place").cast("int"),
        (col("reach") - col("ties") + 1).cast("int").alias("market_place"),
    )


def newcomer_cohorts(
    campaign_sales: DataFrame, first_cohort: Campaign = MODEL_START
) -> DataFrame:
    """Compute retention and sales by cohort age, with accounts grouped by the campaign of their first sale."""
    cohort_index = F.min("campaign_index").over(
        Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY)
    )
    cohort_totals = (
        sales.sales_per_campaign(campaign_sales)
        .filter("amount > 0")
        .withColumn("started", cohort_index)
        .filter(col("started") >= first_cohort.index)
        .groupBy(
            "dataset", "started", (col("campaign_index") - col("started")).alias("age")
        )
        .agg(count("*").alias("sellers"), total("amount").alias("award_sales"))
    )
    cohort_size = first("sellers").over(
        Window.partitionBy("dataset", "started").orderBy("age")
    )
    return cohort_totals.select(
        "dataset",
        campaigns.label("started").alias("cohort"),
        "age",
        "sellers",
        "award_sales",
        cohort_size.alias("cohort_size"),
        (col("sellers") / cohort_size).alias("retention"),
    )


def activity_spells(invoices: DataFrame, market_params: DataFrame) -> DataFrame:
    """Sessionize each account's purchases into spells, splitting on gaps longer than the market's inactivity limit.

    Purchases on the same day always belong to the same spell. Hot keys (accounts with too many purchases for one
    task) are therefore pre-aggregated by day, leaving only one row per day to sort.
    """
    purchases = sales.dated_purchases(invoices).selectExpr(
        *ACCOUNT_KEY,
        "invoice_id",
        "invoicedate AS first_purchase",
        "invoicedate AS last_purchase",
        "1L AS purchase_count",
        "invoiceamount AS amount",
    )
    agg_exprs = [
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("purchase_count").alias("purchase_count"),
        total("amount").alias("amount"),
    ]
    hot_rows, cold_rows = HotKeys(purchases, ACCOUNT_NUMBER_FIRST_KEY).split(purchases)
    daily_totals = (
        hot_rows.distinct()
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, to_date("first_purchase").alias("day"))
        .agg(*agg_exprs)
    )

    order_cols = ["first_purchase", "invoice_id"]
    purchase_date = to_date("first_purchase")
    window = Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY).orderBy(*order_cols)
    is_reactivation = expr("pause > 0 AND pause > limit_days")
    reactivations = count_if(is_reactivation).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        deduplicate_in_groups(
            with_inactivity_limit(union_all([cold_rows, daily_totals]), market_params),
            ACCOUNT_NUMBER_FIRST_KEY,
            order_cols,
        )
        .withColumn("pause", datediff(purchase_date, lag(purchase_date).over(window)))
        .withColumn("spell_number", (reactivations + 1).cast("int"))
        .groupBy(*ACCOUNT_KEY, "spell_number")
        .agg(*agg_exprs, F.max(when(is_reactivation, col("pause"))).alias("days_away"))
    )


def tier_crossing_times(invoices: DataFrame, tier_ladder: DataFrame) -> DataFrame:
    """Find the invoice at which an account's cumulative sales in a quarter first reached each tier threshold.

    If an account has too many invoices in a quarter to sort in one task, its running total is split across tasks.
    """
    group_cols = [*ACCOUNT_NUMBER_FIRST_KEY, "quarter_end"]
    order_cols = ["invoicedate", "invoice_id"]
    dated_sales = sales.invoiced_sales(
        invoices.filter("invoicedate IS NOT NULL")
    ).select(
        *ACCOUNT_KEY,
        campaigns.quarter_end("campaign_index").alias("quarter_end"),
        *order_cols,
        "awardsales",
    )
    cumulative_sales = running_totals(dated_sales, group_cols, order_cols, "awardsales")
    crossing_event = struct(
        col("invoicedate").alias("reached_at"),
        "invoice_id",
        to_money("running_total").alias("running_total"),
    )
    crossings = (
        cumulative_sales.withColumn("cycle_id", campaigns.quarter("quarter_end"))
        .join(
            ladder_rungs(tier_ladder).filter("threshold > 0"), ["dataset", "cycle_id"]
        )
        .filter("running_total >= threshold AND running_total - awardsales < threshold")
        .groupBy(*group_cols, "tier")
        .agg(F.min(crossing_event).alias("first"))
    )
    period = campaigns.quarter_label("quarter_end").alias("period")
    return crossings.select(
        *ACCOUNT_KEY,
        period,
        "tier",
        "first.invoice_id",
        "first.reached_at",
        "first.running_total",
    )
