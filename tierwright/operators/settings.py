"""Lookups against per-market settings: tier ladders, the campaign calendar and the inactivity limit.

These tables do not grow with business volume. Each is reduced to one row per join key to prevent fan-out.
The joins use no hints: Spark broadcasts a side if it is small enough, and shuffles otherwise.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    lag,
    month,
    sequence,
    struct,
    when,
    year,
)

from tierwright.functions import campaigns
from tierwright.functions.accounts import inactivity_cutoff
from tierwright.functions.columns import ColumnOrName, as_column

# Market parameter code for the number of days without an invoice after which an account is dormant.
INACTIVITY_LIMIT_PARAM = "REPMR0030"


def _join_settings(
    df: DataFrame, lookup_value: ColumnOrName, settings: DataFrame, key_col: str
) -> DataFrame:
    """Left join `settings` on the market and on `lookup_value` matching its `key_col` column."""
    return (
        df.withColumn(key_col, as_column(lookup_value))
        .join(settings, ["dataset", key_col], "left")
        .drop(key_col)
    )


def ladder_rungs(tier_ladder: DataFrame) -> DataFrame:
    """Return the tier thresholds as `dataset`, `cycle_id`, `tier` and `threshold`."""
    return tier_ladder.selectExpr(
        "dataset", "cycle_id", "rep_segment + 1 AS tier", "sales_threshold AS threshold"
    )


def with_rungs(df: DataFrame, tier_ladder: DataFrame, cycle: ColumnOrName) -> DataFrame:
    """Add `rungs`, the market's array of tier thresholds for a cycle, as used by `functions.ladder`."""
    ladders = (
        ladder_rungs(tier_ladder)
        .groupBy("dataset", "cycle_id")
        .agg(collect_list(struct("tier", "threshold")).alias("rungs"))
    )
    return _join_settings(df, cycle, ladders, "cycle_id")


def with_quarter_rungs(quarters: DataFrame, tier_ladder: DataFrame) -> DataFrame:
    """Add the quarter's `rungs` and `period` label based on each row's `quarter_end` index."""
    labelled = quarters.withColumn("period", campaigns.quarter_label("quarter_end"))
    return with_rungs(labelled, tier_ladder, campaigns.quarter("quarter_end"))


def with_inactivity_limit(df: DataFrame, market_params: DataFrame) -> DataFrame:
    """Add `limit_days`, the market's inactivity limit, or null if none is configured."""
    limits = market_params.filter(col("parmcode") == INACTIVITY_LIMIT_PARAM)
    return df.join(
        limits.selectExpr("dataset", "pint AS limit_days"), "dataset", "left"
    )


def with_inactivity_cutoff(
    df: DataFrame, market_params: DataFrame, run_date: date
) -> DataFrame:
    """Add the market's inactivity `cutoff` as of the run date. Invoices after it count as recent."""
    df_with_limit = with_inactivity_limit(df, market_params)
    return df_with_limit.withColumn(
        "cutoff", inactivity_cutoff(run_date, "limit_days")
    ).drop("limit_days")


def earliest_cutoff_day(market_params: DataFrame, run_date: date) -> date:
    """Return a lower bound on the dates of recent invoices across all markets."""
    limits = market_params.filter(col("parmcode") == INACTIVITY_LIMIT_PARAM).select(
        "pint"
    )
    max_limit_row = limits.orderBy(desc("pint")).first()
    lookback_days = max(max_limit_row.pint or 0, 0) if max_limit_row else 0
    return date.fromordinal(max(run_date.toordinal() - lookback_days, 1))


def with_campaign_end(
    df: DataFrame, calendar: DataFrame, campaign: ColumnOrName
) -> DataFrame:
    """Add `enddate`, the campaign's last day in the row's market."""
    return _join_settings(
        df, campaign, calendar.select("dataset", "campnumber", "enddate"), "campnumber"
    )


def with_dated_campaign(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Add `dated_campaign`, the market's first campaign that ends on or after `date_col`.

    Each campaign is exploded into the months it spans, which turns the range join into an equi-join with
    two or three candidates. Dates before a market's first end date are clamped to that date.
    """
    campaign_ends = (
        calendar.filter("enddate IS NOT NULL")
        .groupBy(col("dataset").alias("market"), col("enddate").alias("last_day"))
        .agg(F.min("campnumber").alias("dated_campaign"))
    )
    previous_end = lag("last_day").over(
        Window.partitionBy("market").orderBy("last_day")
    )
    months = sequence(_month_number(col("first_day")), _month_number(col("last_day")))
    date_ranges = campaign_ends.withColumn(
        "first_day", coalesce(date_add(previous_end, 1), "last_day")
    )
    date_ranges = date_ranges.withColumn("spanned_month", explode(months))

    first_end_dates = calendar.groupBy("dataset").agg(
        F.min("enddate").alias("first_end")
    )
    lookup_date = when(col(date_col) < col("first_end"), col("first_end")).otherwise(
        col(date_col)
    )
    join_conditions = [
        col("dataset") == col("market"),
        _month_number(lookup_date) == col("spanned_month"),
        lookup_date.between(col("first_day"), col("last_day")),
    ]
    return (
        df.join(first_end_dates, "dataset", "left")
        .join(date_ranges, join_conditions, "left")
        .select(*df.columns, "dated_campaign")
    )


def _month_number(date_col: Column) -> Column:
    return year(date_col) * 12 + month(date_col)
