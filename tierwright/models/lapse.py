"""Lapse (churn) prediction for accounts with recent purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY
from tierwright.models.fitting import feature_array, with_predicted_probability
from tierwright.operators.sales import dated_purchases
from tierwright.scratch import materialize

# Number of earlier cutoffs used for training, and the lookback window of each cutoff, in horizons.
TRAINING_CUTOFFS = 2
LOOKBACK_PERIODS = 4


def lapse_scores(invoices: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Predict the probability that an account makes no purchase in the horizon after the cutoff.

    Only accounts with a purchase in the horizon before the cutoff are scored. The model is trained on cutoffs
    one and two horizons earlier, whose labels are fully observed before `cutoff`. `lapsed` is the actual
    outcome, as far as the journal covers it, and does not affect `score`.
    """
    examples = materialize(
        _build_examples(invoices, cutoff, horizon_days), "lapse-cases"
    )
    scored = with_predicted_probability(
        examples.filter("cuts_ago = 0"),
        examples.filter("cuts_ago > 0"),
        "lapsed",
        "score",
    )
    return scored.select(*ACCOUNT_KEY, "days_idle", "lapsed", "score")


def _build_examples(invoices: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build features and a label per cutoff and then-active account. Counts are of purchase days, not invoices."""
    purchase_days = (
        dated_purchases(invoices)
        .select(
            *ACCOUNT_KEY,
            datediff(lit(cutoff), to_date("invoicedate")).alias("days_before")
        )
        .filter(
            col("days_before").between(
                1 - horizon_days, (TRAINING_CUTOFFS + LOOKBACK_PERIODS) * horizon_days
            )
        )
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        # The set is bounded: at most one entry per day in the range above.
        .agg(collect_set("days_before").alias("days"))
    )
    days_by_cutoff = purchase_days.select(
        *ACCOUNT_KEY, explode("days").alias("days_before")
    ).withColumn("cuts_ago", explode(lit(list(range(TRAINING_CUTOFFS + 1)))))
    age_days = col("days_before") - col("cuts_ago") * horizon_days

    def age_if_within(window_days: int) -> Column:
        return when(age_days.between(1, window_days), age_days)

    lookback_age = age_if_within(LOOKBACK_PERIODS * horizon_days)
    examples = days_by_cutoff.groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "cuts_ago").agg(
        F.min(lookback_age).alias("days_idle"),
        F.max(lookback_age).alias("days_known"),
        count(lookback_age).alias("buying_days"),
        count(age_if_within(horizon_days)).alias("recent_days"),
        count(age_if_within(horizon_days // 3)).alias("latest_days"),
        (~bool_or(age_days.between(1 - horizon_days, 0))).alias("lapsed"),
    )
    days_idle = col("days_idle")
    purchase_rate = col("buying_days") / (
        col("days_known") - days_idle + horizon_days / 3
    )
    log_counts = map(
        log1p, ("days_idle", "days_known", "buying_days", "recent_days", "latest_days")
    )
    # Purchase rate times idle days estimates how many purchases the account has missed at its usual rate.
    features = feature_array(
        [
            *log_counts,
            days_idle / horizon_days,
            log(purchase_rate),
            log1p(purchase_rate * days_idle),
        ]
    )
    return examples.filter(days_idle <= horizon_days).select(
        *ACCOUNT_KEY, "cuts_ago", "days_idle", "lapsed", features
    )
