"""Reports on the official tier history of the sales force.

Window partitions stay small: each covers either one account's history, which has at most one row per campaign,
or rows that are already aggregated by tier.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    MODEL_START,
    Campaign,
    Kpi,
)
from tierwright.functions import campaigns
from tierwright.functions.columns import holds
from tierwright.functions.cycles import CYCLE_LENGTH
from tierwright.functions.money import total
from tierwright.operators.history import get_kpi_history
from tierwright.operators.merge import union_all
from tierwright.operators.population import normalize_accounts
from tierwright.operators.sales import (
    filter_campaign_range,
    filter_valid_campaigns,
    invoiced_sales,
)


def _account_history_window() -> WindowSpec:
    return Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY).orderBy("campaign_index")


def _get_official_tiers(history: DataFrame) -> DataFrame:
    return filter_valid_campaigns(
        get_kpi_history(history, Kpi.OFFICIAL_TIER, "tier").filter("tier IS NOT NULL")
    )


def _share_of_group(*group_cols: str) -> Column:
    return col("account_count") / F.sum("account_count").over(
        Window.partitionBy(*group_cols)
    )


def tier_distribution(history: DataFrame) -> DataFrame:
    """Aggregate account counts, account shares and qualified sales by market, campaign and tier."""
    qualified_sales = get_kpi_history(history, Kpi.QUALIFIED_SALES, "amount").drop(
        "kpi_log"
    )
    group_cols = ["dataset", "campaign", "tier"]
    tier_totals = (
        get_kpi_history(history, Kpi.OFFICIAL_TIER, "tier")
        .join(qualified_sales, [*ACCOUNT_NUMBER_FIRST_KEY, "campaign"], "left")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("account_count"), total("amount").alias("qualified_sales")
        )
    )
    share = _share_of_group("dataset", "campaign").alias("account_share")
    return tier_totals.select(*group_cols, "account_count", share, "qualified_sales")


def _count_quarterly_transitions(history: DataFrame) -> DataFrame:
    """Count tier transitions between consecutive quarter ends; `to_tier` is null if there is no tier at the next."""
    campaign_index = col("campaign_index")
    reviews = _get_official_tiers(history).filter(
        campaign_index == campaigns.quarter_end(campaign_index)
    )
    is_retained = (
        lead(campaign_index).over(_account_history_window())
        == campaign_index + CYCLE_LENGTH
    )
    return (
        reviews.select(
            "dataset",
            col("campaign").alias("from_campaign"),
            col("tier").alias("from_tier"),
            when(is_retained, lead("tier").over(_account_history_window())).alias(
                "to_tier"
            ),
        )
        .groupBy("dataset", "from_campaign", "from_tier", "to_tier")
        .agg(count("*").alias("account_count"))
    )


def tier_migration(history: DataFrame, last_review: Campaign) -> DataFrame:
    """Report promotions, demotions and exits between consecutive quarter ends, up to the last complete review."""
    transitions = _count_quarterly_transitions(
        history.filter(col("campaign") <= str(last_review))
    )
    completed_transitions = transitions.filter(col("from_campaign") < str(last_review))
    return completed_transitions.withColumn(
        "account_share", _share_of_group("dataset", "from_campaign", "from_tier")
    )


def tier_mix_projection(
    history: DataFrame,
    last_review: Campaign,
    num_quarters: int,
    model_start: Campaign = MODEL_START,
) -> DataFrame:
    """Project accounts per tier using a Markov chain of historical quarterly transitions, assuming no new accounts.

    The history is aggregated into one small transition matrix (tiers x tiers) per market, so the whole
    projection is a single expression instead of one join per quarter.
    """
    is_latest = col("from_campaign") == str(last_review)
    account_count = col("account_count")
    transition_counts = (
        _count_quarterly_transitions(
            filter_campaign_range(history, model_start, last_review)
        )
        .groupBy("dataset", "from_tier", "to_tier")
        .agg(
            F.sum(when(~is_latest, account_count)).alias("moves"),
            F.sum(when(is_latest, account_count).otherwise(0)).alias("holders"),
        )
    )
    transition_entry = when(isnotnull("to_tier"), struct("to_tier", "moves"))
    states = transition_counts.groupBy("dataset", col("from_tier").alias("tier")).agg(
        F.sum("holders").cast("double").alias("expected"),
        F.sum("moves").alias("all_moves"),
        map_from_entries(collect_list(transition_entry)).alias("moves_to"),
    )
    market_states = states.groupBy("dataset").agg(
        collect_list(struct("tier", "expected", "all_moves", "moves_to")).alias(
            "states"
        )
    )
    projections = aggregate(
        array_repeat(lit(0), num_quarters),
        array("states"),
        lambda acc, _: array_append(acc, _project_next_quarter(element_at(acc, -1))),
    )
    return (
        market_states.select(
            "dataset", posexplode(projections).alias("quarters_ahead", "states")
        )
        .select("dataset", "quarters_ahead", inline("states"))
        .filter("expected > 0")
        .selectExpr(
            "dataset", "quarters_ahead", "tier", "expected AS expected_accounts"
        )
    )


def _project_next_quarter(states: Column) -> Column:
    def get_probability(source: Column, target: Column) -> Column:
        rate = (
            coalesce(try_element_at(source["moves_to"], target["tier"]), lit(0))
            / source["all_moves"]
        )
        # Treat a tier with no observed transitions as an absorbing state.
        return coalesce(rate, (source["tier"] == target["tier"]).cast("double"))

    def compute_inflow(target: Column) -> Column:
        return aggregate(
            states,
            lit(0.0),
            lambda acc, source: acc
            + source["expected"] * get_probability(source, target),
        )

    return transform(
        states, lambda target: target.withField("expected", compute_inflow(target))
    )


def tier_spells(history: DataFrame) -> DataFrame:
    """Return each account's runs of consecutive campaigns in the same tier. A campaign without a tier ends a run."""
    previous_tier = lag("tier").over(_account_history_window())
    is_consecutive = (
        lag("campaign_index").over(_account_history_window())
        == col("campaign_index") - 1
    )
    flagged_tiers = _get_official_tiers(history).withColumns(
        {
            "tier_before": previous_tier,
            "opens": ~holds(is_consecutive & (previous_tier == col("tier"))),
        }
    )
    spell_start = F.max(when(col("opens"), col("campaign_index"))).over(
        _account_history_window()
    )
    spells = (
        flagged_tiers.withColumn("opened", spell_start)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "opened", "tier")
        .agg(
            count("*").cast("int").alias("campaign_count"),
            min_by("tier_before", "campaign_index").alias("previous_tier"),
        )
    )
    return spells.select(
        *ACCOUNT_KEY,
        campaigns.label("opened").alias("first_campaign"),
        campaigns.label(col("opened") + col("campaign_count") - 1).alias(
            "last_campaign"
        ),
        "tier",
        "campaign_count",
        "previous_tier",
    )


def tier_milestones(
    history: DataFrame, accounts: DataFrame, model_start: Campaign = MODEL_START
) -> DataFrame:
    """Find campaigns where an account reached a new highest tier since both `model_start` and its appointment."""
    campaign = col("campaign")
    campaign_index = col("campaign_index")
    start_campaign = (
        when(campaigns.is_valid("reappcamp"), col("reappcamp"))
        .otherwise("")
        .alias("counted_from")
    )
    tiers = (
        _get_official_tiers(history.filter(campaign >= str(model_start)))
        .join(
            normalize_accounts(accounts).select(*ACCOUNT_KEY, start_campaign),
            ACCOUNT_NUMBER_FIRST_KEY,
        )
        .filter(campaign >= col("counted_from"))
    )
    previous_best = F.max("tier").over(
        _account_history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    milestones = tiers.withColumn("previous_best", previous_best).filter(
        "previous_best IS NULL OR tier > previous_best"
    )
    campaign_gap = (
        campaign_index - lag(campaign_index).over(_account_history_window())
    ).alias("campaigns_waited")
    return milestones.select(
        *ACCOUNT_KEY, "campaign", "tier", "previous_best", campaign_gap
    )


def sales_by_tier_held(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate invoices and award sales by the account's tier as of the start of each campaign.

    Invoices are aggregated per account and campaign and unioned with the tier assignments, which are then
    forward-filled. This avoids a range join on the full invoice journal.
    """
    campaign_totals = (
        invoiced_sales(invoices)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "campaign_index")
        .agg(count("*").alias("invoices"), F.sum("awardsales").alias("amount"))
    )
    # Wrap the tier in a struct so that a null tier also overrides the previous one in the forward fill.
    tier_assignments = filter_valid_campaigns(
        get_kpi_history(history, Kpi.OFFICIAL_TIER, "tier")
    ).select(*ACCOUNT_KEY, "campaign_index", struct("tier").alias("assigned"))
    # A tier is assigned when its campaign closes, so sort it after that campaign's sales.
    window = Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY).orderBy(
        "campaign_index", isnotnull("assigned")
    )
    latest_assignment = last("assigned", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    tier_totals = (
        union_all([campaign_totals, tier_assignments])
        .withColumn("tier", latest_assignment["tier"])
        .filter("invoices IS NOT NULL")
        .groupBy("dataset", "campaign_index", "tier")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            count("*").alias("account_count"),
            total("amount").alias("award_sales"),
        )
    )
    campaign = campaigns.label("campaign_index").alias("campaign")
    return tier_totals.select(
        "dataset", campaign, "tier", "invoice_count", "account_count", "award_sales"
    )
