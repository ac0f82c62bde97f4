"""Backfill of the tier history by replaying past campaign closes from booked sales alone.

Each close depends on the previous one. Instead of running one job per campaign, a whole range of campaigns is
replayed at once using window functions over one row per account and campaign.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY, Campaign
from tierwright.functions import campaigns, ladder
from tierwright.functions.columns import holds
from tierwright.functions.cycles import CYCLE_LENGTH
from tierwright.functions.money import to_money, coalesce_zero
from tierwright.operators.sales import filter_campaign_range, sales_per_campaign
from tierwright.operators.settings import with_rungs

# After this many consecutive campaigns without a booking, an account's tenure resets at its next booking.
LAPSE_CAMPAIGNS = 3


def replay_closes(
    campaign_sales: DataFrame,
    tier_ladder: DataFrame,
    prior_closes: DataFrame,
    first: Campaign,
    last: Campaign,
) -> DataFrame:
    """Replay the closes from `first` to `last`, returning one row per account and campaign since its first booking.

    `prior_closes` is this function's output for any campaigns before `first`; each account resumes from its
    last row there. `campaign_sales` must not contain rows from before the start of the overall backfill.
    Besides the review values, each row has `best_tier`, the highest reviewed tier since the account's start.
    """
    timeline = _with_tenure(_build_timeline(campaign_sales, prior_closes, first, last))
    campaign_index = col("campaign_index")
    tenure = col("tenure")
    is_first_review = tenure == CYCLE_LENGTH
    is_review_due = is_first_review | (
        (tenure > CYCLE_LENGTH)
        & (campaign_index == campaigns.quarter_end(campaign_index))
    )
    cycle = when(is_first_review, campaigns.newcomer_cycle("started")).when(
        is_review_due, campaigns.quarter(campaign_index)
    )
    # A null cycle matches no tier thresholds, so `reviewed_tier` is null between reviews.
    timeline = with_rungs(timeline, tier_ladder, cycle).withColumn(
        "reviewed_tier", ladder.assign_tier("window_sales")
    )

    new_standing = when(
        is_review_due, _standing_struct(col("window_sales"), col("reviewed_tier"))
    ).when(tenure < CYCLE_LENGTH, _standing_struct(lit(0), lit(ladder.ENTRY_TIER)))
    tenure_window = Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY, "started").orderBy(
        campaign_index
    )
    running_window = tenure_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = tenure_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_best_tier = when(
        col("started") == col("carried_start"), col("carried_best")
    )
    timeline = timeline.withColumns(
        {
            "standing": coalesce(
                F.last(new_standing, ignorenulls=True).over(running_window),
                "carried_standing",
            ),
            "best_before": greatest(
                F.max("reviewed_tier").over(preceding_window), carried_best_tier
            ),
        }
    )
    is_new_best = isnotnull("reviewed_tier") & ~holds(
        col("best_before") >= col("reviewed_tier")
    )
    return timeline.select(
        *ACCOUNT_KEY,
        campaigns.label(campaign_index).alias("campaign"),
        "tenure",
        "standing.*",
        is_new_best.alias("first_time"),
        greatest("best_before", "reviewed_tier").alias("best_tier"),
    )


def _standing_struct(qualified_sales: Column, tier: Column) -> Column:
    return struct(
        to_money(qualified_sales).alias("qualified_sales"), tier.alias("tier")
    )


def _build_timeline(
    campaign_sales: DataFrame, prior_closes: DataFrame, first: Campaign, last: Campaign
) -> DataFrame:
    """Build one row per started account and campaign, with rolling `window_sales` and a `starts` flag for a new tenure."""
    bookings = (
        sales_per_campaign(
            filter_campaign_range(campaign_sales, first - LAPSE_CAMPAIGNS, last)
        )
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .agg(
            map_from_entries(collect_list(struct("campaign_index", "amount"))).alias(
                "booked"
            ),
            F.min("campaign_index").alias("first_booking"),
        )
    )
    prior_state = prior_closes.filter(col("campaign") == str(first - 1)).select(
        *ACCOUNT_KEY,
        (first.index - col("tenure")).alias("carried_start"),
        _standing_struct(col("qualified_sales"), col("tier")).alias("carried_standing"),
        col("best_tier").alias("carried_best"),
    )
    start_index = greatest(lit(first.index), coalesce("carried_start", "first_booking"))
    timeline = bookings.join(prior_state, ACCOUNT_NUMBER_FIRST_KEY, "full").withColumn(
        "campaign_index", explode(sequence(start_index, lit(last.index)))
    )
    lagged_sales = [
        try_element_at("booked", col("campaign_index") - lag)
        for lag in range(LAPSE_CAMPAIGNS + 1)
    ]
    return timeline.withColumns(
        {
            "starts": lagged_sales[0].isNotNull()
            & coalesce(*lagged_sales[1:]).isNull(),
            "window_sales": sum(
                coalesce_zero(amount) for amount in lagged_sales[:CYCLE_LENGTH]
            ),
        }
    ).drop("booked")


def _with_tenure(timeline: DataFrame) -> DataFrame:
    campaign_index = col("campaign_index")
    window = (
        Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .orderBy(campaign_index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_index = coalesce(
        F.max(when(col("starts"), campaign_index)).over(window), "carried_start"
    )
    return timeline.withColumn("started", start_index).withColumn(
        "tenure", campaign_index - col("started") + 1
    )
