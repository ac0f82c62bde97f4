"""Planning reports: accounts to contact before the next review, and tier threshold calibration."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    UNIT_KEY,
    Campaign,
    Kpi,
)
from tierwright.functions import campaigns, ladder
from tierwright.functions.accounts import is_active, is_open_unit
from tierwright.functions.columns import holds
from tierwright.functions.cycles import is_newcomer_cycle
from tierwright.functions.money import to_money, total
from tierwright.operators import sales
from tierwright.operators.live import with_next_tier_date
from tierwright.operators.population import accounts_in_units
from tierwright.operators.ranking import amount_distribution, top_per_group
from tierwright.operators.settings import ladder_rungs, with_rungs
from tierwright.operators.skew import join_lookup
from tierwright.operators.snapshot import with_stored_kpis
from tierwright.scratch import materialize

# Tier -> target percentage of selling accounts at or above that tier.
PLANNED_MIX = {2: 60, 3: 35, 4: 15, 5: 5, 6: 1}


def near_next_tier(
    standings: DataFrame, accounts: DataFrame, org_units: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` active sellers in each open unit with the smallest gap to their next tier."""
    unit_accounts = accounts_in_units(
        accounts.filter(is_active()), org_units.filter(is_open_unit())
    )
    promotable = standings.filter("achieved_sales > 0 AND next_tier_gap IS NOT NULL")
    candidates = promotable.join(
        unit_accounts.select(*UNIT_KEY, "accountnumber"), ACCOUNT_NUMBER_FIRST_KEY
    )
    top_candidates = top_per_group(
        candidates, UNIT_KEY, ["next_tier_gap", "accountnumber"], top_n
    )
    return top_candidates.select(
        *UNIT_KEY, "place", "accountnumber", "achieved_tier", "next_tier_gap"
    )


def demotion_risk(
    standings: DataFrame, snapshot: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find active, established accounts whose achieved tier is below their official tier.

    `shortfall` is the amount they must still sell before `next_tier_date` to keep their official tier.
    """
    established = standings.filter(is_active() & ~is_newcomer_cycle("current_cycle"))
    at_risk = with_stored_kpis(established, snapshot, Kpi.OFFICIAL_TIER).filter(
        "achieved_tier < official_tier"
    )
    shortfall = to_money(
        ladder.min_threshold_for_tier("official_tier") - col("achieved_sales")
    ).alias("shortfall")
    return with_next_tier_date(at_risk, calendar).select(
        *ACCOUNT_KEY,
        "official_tier",
        "achieved_tier",
        "achieved_sales",
        shortfall,
        "next_tier_date"
    )


def ladder_what_if(
    campaign_sales: DataFrame,
    tier_ladder: DataFrame,
    quarter_end: Campaign,
    threshold_percents: Sequence[int],
) -> DataFrame:
    """Simulate a quarter's tier assignments with all thresholds scaled to each of `threshold_percents`."""
    sellers = with_rungs(
        sales.sales_in_quarter(campaign_sales, quarter_end),
        tier_ladder,
        lit(quarter_end.quarter),
    )
    return (
        sellers.withColumn("tier_now", ladder.assign_tier("amount"))
        .withColumn("threshold_percent", explode(lit(list(threshold_percents))))
        .withColumn(
            "tier_then",
            ladder.assign_tier("amount", ladder.scale_thresholds("threshold_percent")),
        )
        .groupBy("dataset", "threshold_percent", "tier_now", "tier_then")
        .agg(count("*").alias("account_count"), total("amount").alias("award_sales"))
    )


def _build_candidate_thresholds(
    sellers: DataFrame, group_cols: list[str], mix: Mapping[int, int]
) -> DataFrame:
    """Return each distinct amount as a candidate threshold per planned tier, with its qualifying account count."""
    distribution = amount_distribution(sellers, group_cols, "amount").withColumnRenamed(
        "group_total", "sellers"
    )
    targets = array(
        *(
            struct(lit(tier).alias("tier"), lit(pct).alias("percent"))
            for tier, pct in mix.items()
        )
    )
    return distribution.select("*", inline(targets))


def _is_highest_threshold_reached_by(min_accounts: Column) -> Column:
    """Return whether a candidate is the highest threshold reached by at least `min_accounts` accounts."""
    return (col("reach") >= min_accounts) & (col("reach") - col("ties") < min_accounts)


def _planned_account_count() -> Column:
    return col("sellers") * col("percent") * expr("0.01BD")


def ladder_calibration(
    campaign_sales: DataFrame, mix: Mapping[int, int] = PLANNED_MIX
) -> DataFrame:
    """Compute the exact thresholds that would have produced the planned tier mix in each market and past quarter."""
    sellers = sales.sales_per_quarter(campaign_sales).filter("amount > 0")
    candidates = _build_candidate_thresholds(sellers, ["dataset", "quarter_end"], mix)
    return candidates.filter(
        _is_highest_threshold_reached_by(_planned_account_count())
    ).select(
        "dataset",
        campaigns.quarter_label("quarter_end").alias("period"),
        "tier",
        col("amount").alias("threshold"),
        col("reach").alias("accounts_reaching"),
    )


def optimize_tier_thresholds(
    campaign_sales: DataFrame,
    tier_ladder: DataFrame,
    snapshot: DataFrame,
    quarter_end: Campaign,
    mix: Mapping[int, int] = PLANNED_MIX,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Find the threshold for each market and tier that meets the planned mix with the fewest demotions.

    The number of sellers reaching a tier may deviate from its target by `tolerance_percent` of that target. A seller
    is demoted when their sales are below the threshold of their official tier, so each tier can be optimized
    independently and exactly: of all sales amounts in the quarter, the lowest within tolerance minimizes
    demotions. If ties or a very small market leave no candidate within tolerance, the closest one is proposed.
    Shares and demotions under the current ladder are included for comparison.
    """
    quarter_sales = sales.sales_in_quarter(campaign_sales, quarter_end).filter(
        "amount > 0"
    )
    sellers = materialize(
        with_stored_kpis(quarter_sales, snapshot, Kpi.OFFICIAL_TIER), "quarter-sellers"
    )
    target = _planned_account_count()
    excess_deviation = greatest(
        F.abs(col("reach") - target) * 100 - target * tolerance_percent, lit(0)
    )
    candidates = _build_candidate_thresholds(sellers, ["dataset"], mix).withColumn(
        "miss", excess_deviation
    )
    proposals = top_per_group(
        candidates, ["dataset", "tier"], ["miss", "amount"], 1
    ).selectExpr(
        "dataset",
        "tier",
        "percent",
        "sellers",
        "reach",
        "amount AS proposed_threshold",
        "miss = 0 AS meets_plan",
    )

    seller_tiers = with_rungs(
        sellers, tier_ladder, lit(quarter_end.quarter)
    ).withColumn("tier_now", ladder.assign_tier("amount"))
    holds_tier = col("official_tier") == col("tier")
    qualifies_now = holds(col("tier_now") >= col("tier"))
    impact = (
        join_lookup(seller_tiers, materialize(proposals, "proposals"), ["dataset"])
        .groupBy(*proposals.columns)
        .agg(
            count_if(qualifies_now).alias("reach_now"),
            count_if(holds_tier).alias("holders"),
            count_if(holds_tier & ~qualifies_now).alias("current_demotions"),
            count_if(holds_tier & (col("amount") < col("proposed_threshold"))).alias(
                "proposed_demotions"
            ),
        )
    )
    current_thresholds = ladder_rungs(tier_ladder).filter(
        col("cycle_id") == quarter_end.quarter
    )
    return impact.join(current_thresholds, ["dataset", "tier"], "left").selectExpr(
        "dataset",
        "tier",
        "threshold AS current_threshold",
        "proposed_threshold",
        "percent / 100 AS planned_share",
        "reach_now / sellers AS current_share",
        "reach / sellers AS proposed_share",
        "meets_plan",
        "holders",
        "current_demotions",
        "proposed_demotions",
    )
