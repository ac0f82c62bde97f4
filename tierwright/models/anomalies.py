"""Flag anomalous purchases before a review: data entry errors and last-minute purchases made to reach a tier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    greatest,
    isnull,
    lit,
    log,
    sqrt,
    to_date,
    when,
)

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY
from tierwright.functions import campaigns, ladder
from tierwright.functions.accounts import is_purchase
from tierwright.functions.columns import holds
from tierwright.functions.money import MONEY
from tierwright.models.closing_days import closing_delays
from tierwright.operators.sales import invoiced_sales
from tierwright.operators.settings import with_campaign_end, with_quarter_rungs
from tierwright.operators.skew import join_lookup
from tierwright.scratch import materialize

# Prior weight, in purchases, used to shrink an account's statistics toward its market average.
PRIOR_PURCHASES = 3
# Floors the standard deviation of log amounts at 0.1, so tiny changes among identical purchases are not outliers.
MIN_VARIANCE = 0.01
# Z-score thresholds for flagging an outlier amount and a suspicious tier-deciding purchase, respectively.
OUTLIER_DEVIATION = 4
QUARTER_END_DEVIATION = 1.5
# A purchase is last-minute if made on the account's quarter close date or up to this many days before it.
QUARTER_END_DAYS = 3
# Points that each triggered rule adds to the score, on top of the absolute deviation.
RULE_WEIGHTS = {"award_above_amount": 4, "bought_tier": 3, "unknown_account": 1}

_ACCOUNT_CAMPAIGN_KEY = [*ACCOUNT_KEY, "campaign_index"]


def invoice_anomaly_scores(
    invoices: DataFrame,
    accounts: DataFrame,
    org_units: DataFrame,
    calendar: DataFrame,
    tier_ladder: DataFrame,
) -> DataFrame:
    """Score every purchase that counts toward a tier. Higher is more anomalous; `reason` names the triggered rule.

    `deviation` is the z-score of the log amount relative to `expected_amount`. Both are estimated from the market's
    campaign mean and the account's other purchases (leave-one-out), so an outlier cannot mask itself.
    `decides_tier` is true if the quarter would have earned a lower tier without this purchase.
    `days_to_close` is the number of days until the account's own unit closes that quarter.
    """
    sales = invoiced_sales(invoices).select(
        "invoice_id",
        *_ACCOUNT_CAMPAIGN_KEY,
        to_date("invoicedate").alias("day"),
        when(is_purchase(), col("invoiceamount")).alias("invoiceamount"),
        "awardsales",
    )
    sales = materialize(sales.distinct(), "unique-invoices")
    log_amount = log("invoiceamount")
    campaign_totals = sales.groupBy(*_ACCOUNT_CAMPAIGN_KEY).agg(
        count(log_amount).alias("n"),
        F.sum(log_amount).alias("sizes"),
        F.sum(log_amount * log_amount).alias("squares"),
        F.sum("awardsales").alias("awards"),
    )
    purchases = sales.filter("invoiceamount IS NOT NULL")
    context = _with_tier_margin(
        _with_baseline_stats(materialize(campaign_totals, "purchase-sums")),
        calendar,
        tier_ladder,
    )
    context = context.join(
        closing_delays(purchases, accounts, org_units, calendar),
        ACCOUNT_NUMBER_FIRST_KEY,
        "left",
    ).select(
        *_ACCOUNT_CAMPAIGN_KEY,
        "level",
        "market_variance",
        "purchases",
        "offsets",
        "offset_squares",
        "cushion",
        "enddate",
        "delay",
    )
    return _score_purchases(
        join_lookup(
            purchases, materialize(context, "purchase-context"), _ACCOUNT_CAMPAIGN_KEY
        )
    )


def _with_baseline_stats(campaign_totals: DataFrame) -> DataFrame:
    """Add each campaign's mean and variance of log amounts, and each account's sums of residuals from those means."""
    market_stats = campaign_totals.groupBy("dataset", "campaign_index").agg(
        expr("sum(sizes) / sum(n) AS level"),
        expr("sum(squares) / sum(n) - pow(sum(sizes) / sum(n), 2) AS market_variance"),
    )
    account_window = Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY)
    market_stats = materialize(market_stats, "campaign-levels")
    return join_lookup(
        campaign_totals, market_stats, ["dataset", "campaign_index"]
    ).withColumns(
        {
            "purchases": F.sum("n").over(account_window),
            "offsets": expr("sum(sizes - n * level)").over(account_window),
            "offset_squares": expr(
                "sum(squares - 2 * level * sizes + n * level * level)"
            ).over(account_window),
        }
    )


def _with_tier_margin(
    campaign_totals: DataFrame, calendar: DataFrame, tier_ladder: DataFrame
) -> DataFrame:
    """Add the quarter's end date and `cushion`, the margin of its sales above the earned tier's threshold."""
    quarters = campaign_totals.withColumn(
        "quarter_end", campaigns.quarter_end("campaign_index")
    )
    quarter_window = Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY, "quarter_end")
    quarters = quarters.withColumn(
        "quarter_sales", F.sum("awards").over(quarter_window)
    )
    threshold = ladder.min_threshold_for_tier(col("earned_tier"))
    with_tiers = with_quarter_rungs(quarters, tier_ladder).withColumn(
        "earned_tier", ladder.assign_tier("quarter_sales")
    )
    with_tiers = with_tiers.withColumn(
        "cushion", when(threshold > 0, col("quarter_sales") - threshold)
    )
    return with_campaign_end(with_tiers, calendar, campaigns.label("quarter_end"))


def _score_purchases(purchases: DataFrame) -> DataFrame:
    residual = log("invoiceamount") - col("level")
    n_other_purchases = col("purchases") - 1
    total_weight = n_other_purchases + PRIOR_PURCHASES
    mean_residual = (col("offsets") - residual) / total_weight
    sum_squares = (
        col("offset_squares")
        - residual * residual
        + PRIOR_PURCHASES * col("market_variance")
    )
    stddev = sqrt(
        greatest(
            sum_squares / total_weight - mean_residual * mean_residual,
            lit(MIN_VARIANCE),
        )
    )
    enriched = purchases.withColumns(
        {
            "expected_amount": exp(col("level") + mean_residual).try_cast(MONEY),
            "deviation": F.round((residual - mean_residual) / stddev, 3),
            "decides_tier": holds(col("awardsales") > col("cushion")),
            "days_to_close": datediff("enddate", "day") + coalesce("delay", lit(0)),
        }
    )
    deviation = col("deviation")
    is_last_minute = col("days_to_close").between(0, QUARTER_END_DAYS)
    rules = {
        "award_above_amount": col("awardsales") > col("invoiceamount"),
        "outsized": deviation >= OUTLIER_DEVIATION,
        "undersized": deviation <= -OUTLIER_DEVIATION,
        "bought_tier": col("decides_tier")
        & is_last_minute
        & (deviation >= QUARTER_END_DEVIATION),
        "unknown_account": isnull("delay"),
    }
    rule_score = sum(
        when(rules[name], points).otherwise(0) for name, points in RULE_WEIGHTS.items()
    )
    return enriched.select(
        "invoice_id",
        *ACCOUNT_KEY,
        campaigns.label("campaign_index").alias("campaign"),
        "invoiceamount",
        "expected_amount",
        "deviation",
        "decides_tier",
        "days_to_close",
        (F.abs(deviation) + rule_score).alias("score"),
        coalesce(*(when(condition, name) for name, condition in rules.items())).alias(
            "reason"
        ),
    )
