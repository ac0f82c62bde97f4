"""Jobs that train a model on the data available at a cutoff and score every candidate."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierwright import defaults
from tierwright.domain import Campaign, parse_quarter_end
from tierwright.models import anomalies, clusters, lapse, recommendations, sales_outlook
from tierwright.plans.inputs import read_accepted_orders
from tierwright.sources.tables import read_table, read_tables


def lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    cut: date = defaults.LAPSE_CUTOFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each purchasing representative's lapse (churn) probability, so they can be contacted in time."""
    return lapse.lapse_scores(
        read_table(spark, data_dir, "invoices"), cut, horizon_days
    )


def quarter_sales_forecast(
    spark: SparkSession, data_dir: str, known_through: str = defaults.PRIOR_REVIEW
) -> DataFrame:
    """Forecast next quarter's sales and the resulting tier for each representative with sales."""
    tables = read_tables(spark, data_dir, "campaign_sales", "tier_ladder")
    return sales_outlook.quarter_forecast(*tables, parse_quarter_end(known_through))


def newcomer_tier_prediction(
    spark: SparkSession,
    data_dir: str,
    first_start: str = defaults.PRIOR_REVIEW,
    last_start: str = defaults.LAST_REVIEW,
    target_tier: int = 3,
) -> DataFrame:
    """Use each newcomer's first campaign to predict the probability of reaching `target_tier` at their first review."""
    tables = read_tables(spark, data_dir, "campaign_sales", "tier_ladder")
    return sales_outlook.predict_newcomer_tier_probability(
        *tables, Campaign.parse(first_start), Campaign.parse(last_start), target_tier
    )


def account_clusters(
    spark: SparkSession,
    data_dir: str,
    year: int = defaults.RUN_DATE.year - 1,
    groups: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster representatives by the recency, frequency and monetary value (RFM) of a year's purchases."""
    return clusters.account_clusters(
        read_table(spark, data_dir, "invoices"), year, groups, seed
    )


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.RECOMMENDATION_CUTOFF,
    top_n: int = 5,
) -> DataFrame:
    """Recommend the items each web-shop customer is most likely to buy, excluding those already purchased."""
    return recommendations.recommend_items(
        read_accepted_orders(spark, data_dir), cutoff, top_n
    )


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Score how anomalous each purchase is for its account and campaign, to detect entry errors and tier gaming."""
    table_names = (
        "invoices",
        "accounts",
        "org_units",
        "campaign_calendar",
        "tier_ladder",
    )
    return anomalies.invoice_anomaly_scores(
        *read_tables(spark, data_dir, *table_names, market=market)
    )
