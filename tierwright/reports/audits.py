"""Data quality checks on the sales and audit notes behind review decisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    MODEL_START,
    Campaign,
    Kpi,
)
from tierwright.functions import campaigns, ladder
from tierwright.functions.changes import changed
from tierwright.functions.columns import holds
from tierwright.functions.cycles import CYCLE_LENGTH
from tierwright.functions.money import to_money, noted_amount, coalesce_zero, total
from tierwright.operators import sales
from tierwright.operators.history import get_kpi_history
from tierwright.operators.merge import union_all
from tierwright.operators.ranking import top_per_group
from tierwright.operators.settings import with_quarter_rungs, with_rungs


def sales_reconciliation(
    invoices: DataFrame, campaign_sales: DataFrame, last_closed: Campaign
) -> DataFrame:
    """Return mismatches between booked sales and invoice totals per account and closed campaign."""
    amount = coalesce_zero("awardsales")
    group_keys = [*ACCOUNT_KEY, "campaign"]
    entries = union_all(
        [
            sales.invoiced_sales(invoices).select(
                *group_keys, amount.alias("invoiced")
            ),
            sales.booked_sales(campaign_sales).select(
                *group_keys, amount.alias("booked")
            ),
        ]
    )
    mismatch_kind = (
        when(isnull("booked"), "not_booked")
        .when(isnull("invoiced"), "not_invoiced")
        .otherwise("differs")
    )
    return (
        entries.filter(col("campaign") <= str(last_closed))
        .groupBy(*group_keys)
        .agg(
            to_money(F.sum("invoiced")).alias("invoiced"),
            to_money(F.sum("booked")).alias("booked"),
        )
        .withColumns(
            {
                "difference": to_money(
                    coalesce_zero("booked") - coalesce_zero("invoiced")
                ),
                "kind": mismatch_kind,
            }
        )
        .filter("difference != 0")
    )


def audit_note_check(history: DataFrame) -> DataFrame:
    """Return official tiers whose audit note cannot be parsed or does not match the recorded qualified sales."""
    join_keys = [*ACCOUNT_KEY, "campaign"]
    notes = get_kpi_history(history, Kpi.OFFICIAL_TIER, "tier").filter(
        "kpi_log IS NOT NULL"
    )
    qualified_sales = get_kpi_history(
        history, Kpi.QUALIFIED_SALES, "qualified_sales"
    ).drop("kpi_log")
    problem = (
        when(isnull("noted_amount"), "unreadable")
        .when(isnull("qualified_sales"), "no_sales")
        .when(col("noted_amount") != col("qualified_sales"), "differs")
    )
    return (
        notes.select(
            *join_keys, "kpi_log", noted_amount("kpi_log").alias("noted_amount")
        )
        .join(qualified_sales, join_keys, "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )


def tier_override_check(
    history: DataFrame, tier_ladder: DataFrame, model_start: Campaign = MODEL_START
) -> DataFrame:
    """Return quarter-end tiers that do not match their recorded qualified sales under the current thresholds.

    The history does not identify graduating newcomers, so a tier also passes if it matches the thresholds of the
    newcomer cycle ending in that campaign. Rows without an audit note belong to newcomers, who are not reviewed. The
    `finding` is "override", or "ungradable" when the quarter's thresholds yield no tier to compare against.
    """
    campaign_index = col("campaign_index")
    tiers_with_notes = get_kpi_history(history, Kpi.OFFICIAL_TIER, "tier").filter(
        "tier IS NOT NULL AND kpi_log IS NOT NULL"
    )
    reviews = sales.filter_valid_campaigns(
        tiers_with_notes.filter(col("campaign") >= str(model_start))
    )
    qualified_sales = get_kpi_history(
        history, Kpi.QUALIFIED_SALES, "qualified_sales"
    ).filter("qualified_sales IS NOT NULL")
    df = reviews.filter(campaign_index == campaigns.quarter_end(campaign_index)).join(
        qualified_sales.drop("kpi_log"), [*ACCOUNT_NUMBER_FIRST_KEY, "campaign"]
    )
    cycle_by_column = {
        "earned_tier": campaigns.quarter(campaign_index),
        "as_graduate": campaigns.newcomer_cycle(campaign_index - CYCLE_LENGTH + 1),
    }
    for column, cycle in cycle_by_column.items():
        df = (
            with_rungs(df, tier_ladder, cycle)
            .withColumn(column, ladder.assign_tier("qualified_sales"))
            .drop("rungs")
        )
    mismatches = df.filter(
        changed("tier", "earned_tier") & changed("tier", "as_graduate")
    )
    finding = (
        when(isnull("earned_tier"), "ungradable").otherwise("override").alias("finding")
    )
    return mismatches.select(
        *ACCOUNT_KEY,
        "campaign",
        "tier",
        "qualified_sales",
        "earned_tier",
        "kpi_log",
        finding,
    )


def _invoiced_sales_with_quarter(invoices: DataFrame) -> DataFrame:
    return sales.invoiced_sales(invoices).withColumn(
        "quarter_end", campaigns.quarter_end("campaign_index")
    )


def late_invoice_tier_changes(
    invoices: DataFrame, calendar: DataFrame, tier_ladder: DataFrame
) -> DataFrame:
    """Return account quarters whose tier depends on invoices dated on or before the close but posted after it."""
    close_dates = sales.filter_valid_campaigns(calendar, "campnumber").selectExpr(
        "dataset", "campaign_index AS quarter_end", "enddate"
    )
    is_late = holds(expr("date(invoicedate) <= enddate AND date(postedat) > enddate"))
    quarterly_sales = (
        _invoiced_sales_with_quarter(invoices)
        .join(close_dates, ["dataset", "quarter_end"], "left")
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "quarter_end")
        .agg(
            total(when(~is_late, col("awardsales"))).alias("on_time_sales"),
            total("awardsales").alias("all_sales"),
        )
        .filter("on_time_sales != all_sales")
    )
    tier_comparison = with_quarter_rungs(quarterly_sales, tier_ladder).select(
        *ACCOUNT_KEY,
        "period",
        "on_time_sales",
        "all_sales",
        ladder.assign_tier("on_time_sales").alias("on_time_tier"),
        ladder.assign_tier("all_sales").alias("restated_tier"),
    )
    return tier_comparison.filter(changed("on_time_tier", "restated_tier"))


def post_review_returns(invoices: DataFrame, tier_ladder: DataFrame) -> DataFrame:
    """Find account quarters whose tier would be lower after deducting the next campaign's returns."""
    award_sales = col("awardsales")
    quarter_end = col("quarter_end")
    opening_return = when(
        (campaigns.position("campaign_index") == 1) & (award_sales < 0), -award_sales
    )
    quarterly_sales = (
        _invoiced_sales_with_quarter(invoices)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "quarter_end")
        .agg(
            total(award_sales).alias("quarter_sales"),
            total(opening_return).alias("opening_returns"),
        )
    )
    account_window = Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY).orderBy(quarter_end)
    has_next_quarter = (
        lead(quarter_end).over(account_window) == quarter_end + CYCLE_LENGTH
    )
    returned_sales = when(
        has_next_quarter, lead("opening_returns").over(account_window)
    )
    quarters_with_returns = quarterly_sales.withColumn(
        "returned_sales", returned_sales
    ).filter("returned_sales > 0")
    tier_comparison = with_quarter_rungs(quarters_with_returns, tier_ladder).select(
        *ACCOUNT_KEY,
        "period",
        "quarter_sales",
        "returned_sales",
        ladder.assign_tier("quarter_sales").alias("earned_tier"),
        ladder.assign_tier(col("quarter_sales") - col("returned_sales")).alias(
            "net_tier"
        ),
    )
    return tier_comparison.filter("net_tier < earned_tier")


def review_audit_sample(
    history: DataFrame, campaign: Campaign, per_stratum: int, seed: int
) -> DataFrame:
    """Return a random sample of a review's tier assignments, stratified by market and tier, with sampling weights.

    Accounts are selected uniformly within each stratum by a seeded hash of their key, so the sample is
    deterministic regardless of file layout or task retries.
    """
    stratum_keys = ["dataset", "stratum"]
    # Wrap the tier in a struct to make the join key null-safe.
    assignments = (
        get_kpi_history(history, Kpi.OFFICIAL_TIER, "tier")
        .filter(col("campaign") == str(campaign))
        .withColumn("stratum", struct("tier"))
    )
    sample_hash = xxhash64(lit(seed), "campaign", *ACCOUNT_KEY)
    stratum_sizes = assignments.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    sample = top_per_group(
        assignments, stratum_keys, [sample_hash, "accountnumber"], per_stratum
    )
    return sample.join(stratum_sizes, stratum_keys).select(
        *ACCOUNT_KEY, "tier", "kpi_log", "stratum_size", weight.alias("weight")
    )
