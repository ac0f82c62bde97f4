"""Models for forecasting next-quarter sales and predicting the outcome of a newcomer's first review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    exp,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
)

from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    MODEL_START,
    Campaign,
)
from tierwright.functions import campaigns, ladder
from tierwright.functions.columns import holds
from tierwright.functions.cycles import CYCLE_LENGTH
from tierwright.functions.money import to_money, coalesce_zero, total
from tierwright.models.fitting import (
    feature_array,
    log_size,
    with_predicted_probability,
    with_predicted_value,
)
from tierwright.operators.sales import (
    booked_sales,
    filter_campaign_range,
    sales_per_campaign,
)
from tierwright.operators.settings import with_rungs
from tierwright.scratch import materialize

TRAINING_QUARTERS = 3
LOOKBACK_QUARTERS = 4
_POSITIONS = ["first_campaign", "middle_campaign", "last_campaign"]
# Natural log of the largest money amount. Predictions are capped here so that extrapolation cannot overflow the type.
_MAX_LOG_AMOUNT = 36


def quarter_forecast(
    campaign_sales: DataFrame, tier_ladder: DataFrame, as_of: Campaign
) -> DataFrame:
    """Forecast next-quarter sales and tier for each account with sales in the quarter ending at `as_of`.

    The model is trained on earlier quarter-to-quarter transitions on a log scale, so the forecast is a typical
    value rather than a mean. `actual_sales` is included for evaluation and does not affect the forecast.
    """
    examples = materialize(
        _build_quarter_examples(campaign_sales, as_of), "forecast-cases"
    )
    scoring_df = examples.filter("quarters_ago = 0")
    train_df = examples.filter("quarters_ago > 0")
    predictions = with_predicted_value(
        scoring_df, train_df, log_size("actual_sales"), "log_sales"
    )
    forecast = to_money(
        expm1(least(greatest("log_sales", lit(0)), lit(_MAX_LOG_AMOUNT)))
    )
    next_quarter = lit((as_of + CYCLE_LENGTH).quarter)
    return with_rungs(
        predictions.withColumn("forecast_sales", forecast), tier_ladder, next_quarter
    ).select(
        *ACCOUNT_KEY,
        "previous_sales",
        "actual_sales",
        "forecast_sales",
        ladder.assign_tier("forecast_sales").alias("forecast_tier"),
    )


def _build_quarter_examples(campaign_sales: DataFrame, as_of: Campaign) -> DataFrame:
    """Build one example per account and quarter with sales, using past sales as features and next quarter's as the label."""
    first_campaign = as_of - (
        (TRAINING_QUARTERS + LOOKBACK_QUARTERS) * CYCLE_LENGTH - 1
    )
    quarter_end = campaigns.quarter_end("campaign_index")
    position = campaigns.position("campaign_index")
    quarterly_sales = (
        booked_sales(
            filter_campaign_range(campaign_sales, first_campaign, as_of + CYCLE_LENGTH)
        )
        .groupBy(
            *ACCOUNT_NUMBER_FIRST_KEY,
            ((as_of.index - quarter_end) / CYCLE_LENGTH)
            .cast("int")
            .alias("quarters_ago"),
        )
        .agg(
            total("awardsales").alias("amount"),
            *(
                F.sum(when(position == n, coalesce_zero("awardsales"))).alias(name)
                for n, name in enumerate(_POSITIONS, 1)
            ),
        )
    )

    def window_sum(col: Column | str, start_offset: int, end_offset: int) -> Column:
        window = Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY).orderBy(
            desc("quarters_ago")
        )
        return greatest(
            F.sum(col).over(window.rangeBetween(start_offset, end_offset)), lit(0)
        )

    has_sales = [isnotnull(name).cast("int") for name in _POSITIONS]
    sales_amounts = [
        "amount",
        *_POSITIONS[1:],
        window_sum("amount", -1, -1),
        window_sum("amount", 1 - LOOKBACK_QUARTERS, 0),
    ]
    activity_features = [
        sum(has_sales),
        window_sum(sum(has_sales), 1 - LOOKBACK_QUARTERS, 0),
        has_sales[-1],
    ]
    examples = quarterly_sales.select(
        *ACCOUNT_KEY,
        "quarters_ago",
        to_money(greatest("amount", lit(0))).alias("previous_sales"),
        to_money(window_sum("amount", 1, 1)).alias("actual_sales"),
        feature_array(
            [
                *map(log_size, sales_amounts),
                *activity_features,
                has_sales[-1] * log_size("amount"),
            ]
        ),
    )
    return examples.filter(F.col("quarters_ago").between(0, TRAINING_QUARTERS))


def predict_newcomer_tier_probability(
    campaign_sales: DataFrame,
    tier_ladder: DataFrame,
    first_start: Campaign,
    last_start: Campaign,
    target_tier: int,
) -> DataFrame:
    """Predict the probability of reaching `target_tier` at the first review for accounts starting in a campaign range.

    Features use only the account's first campaign, normalized by its own tier threshold so that markets are
    comparable. The model is trained on newcomers whose first review preceded the range. `reached` is the
    actual outcome and does not affect `score`.
    """
    start_index = F.col("started")
    is_scoring_row = start_index.between(first_start.index, last_start.index)
    is_training_row = start_index.between(
        MODEL_START.index, (first_start - CYCLE_LENGTH).index
    )
    observed_sales = campaign_sales.filter(
        F.col("campaign") < str(last_start + CYCLE_LENGTH)
    )
    newcomers = (
        sales_per_campaign(observed_sales)
        .withColumn(
            "started",
            F.min("campaign_index").over(Window.partitionBy(*ACCOUNT_NUMBER_FIRST_KEY)),
        )
        .filter(
            (is_scoring_row | is_training_row)
            & (F.col("campaign_index") < start_index + CYCLE_LENGTH)
        )
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "started")
        .agg(
            min_by("amount", "campaign_index").alias("first_sales"),
            total("amount").alias("cycle_sales"),
        )
    )
    labeled = with_rungs(
        newcomers, tier_ladder, campaigns.newcomer_cycle(start_index)
    ).withColumns(
        {
            "reached": holds(ladder.assign_tier("cycle_sales") >= target_tier),
            "needed": ladder.min_threshold_for_tier(lit(target_tier)),
        }
    )
    has_threshold = isnotnull("needed")
    log_progress = log_size("first_sales") - log_size("needed")
    feature_cols = [
        lit(1),
        log_progress,
        least(exp(log_progress), lit(1)),
        (F.col("first_sales") <= 0).cast("int"),
    ]
    features = feature_array(
        [coalesce_zero(when(has_threshold, col)) for col in feature_cols]
    )
    examples = materialize(
        labeled.select(*ACCOUNT_KEY, "started", "first_sales", "reached", features),
        "newcomer-cases",
    )
    scored = with_predicted_probability(
        examples.filter(is_scoring_row),
        examples.filter(is_training_row),
        "reached",
        "score",
    )
    return scored.select(
        *ACCOUNT_KEY,
        campaigns.label(start_index).alias("start_campaign"),
        "first_sales",
        "reached",
        "score",
    )
