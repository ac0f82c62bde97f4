"""Storage layout, partition pruning, validation and campaign tagging for the invoice journal."""

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    date_add,
    isnull,
    lit,
    to_date,
    when,
)

from tierwright.functions import campaigns
from tierwright.functions.accounts import normalize_account_number
from tierwright.functions.columns import holds
from tierwright.functions.times import timestamp_ntz_literal
from tierwright.operators.settings import with_campaign_end, with_dated_campaign


def with_layout(invoices: DataFrame) -> DataFrame:
    """Add the `schemas.JOURNAL_LAYOUT` columns. `invoice_month` is an empty string for undated invoices."""
    month = coalesce(to_date("invoicedate").cast("string").substr(1, 7), lit(""))
    return invoices.withColumns(
        {"invoice_month": month, "posted_day": to_date("postedat")}
    )


def filter_dated_from(invoices: DataFrame, start_date: date) -> DataFrame:
    """Return invoices dated on or after `start_date`, pruning partitions by `invoice_month` if the column exists."""
    recent = invoices.filter(
        F.col("invoicedate")
        >= timestamp_ntz_literal(datetime.combine(start_date, time.min))
    )
    return (
        recent.filter(F.col("invoice_month") >= start_date.isoformat()[:7])
        if "invoice_month" in recent.columns
        else recent
    )


def filter_posted_after(invoices: DataFrame, watermark: datetime) -> DataFrame:
    """Return invoices posted after `watermark`, skipping earlier days by `posted_day` if the column exists."""
    recent = invoices.filter(F.col("postedat") > timestamp_ntz_literal(watermark))
    return (
        recent.filter(F.col("posted_day") >= watermark.date())
        if "posted_day" in recent.columns
        else recent
    )


def filter_after_watermarks(
    invoices: DataFrame, watermarks: Mapping[str, datetime]
) -> DataFrame:
    """Return each given market's invoices posted after its watermark. The earliest watermark is pushed down to the scan."""
    watermark_map = create_map(
        *(
            col
            for market, ts in watermarks.items()
            for col in (lit(market), timestamp_ntz_literal(ts))
        )
    )
    return filter_posted_after(invoices, min(watermarks.values())).filter(
        F.col("postedat") > watermark_map[F.col("dataset")]
    )


def with_reject_reason(invoices: DataFrame) -> DataFrame:
    """Add `reject_reason`: the first failed check that excludes the invoice from all KPIs, or null if it is valid."""
    reason = (
        when(isnull(normalize_account_number("invoiceaccount")), "no_account")
        .when(~holds(campaigns.is_valid("purpose")), "bad_campaign")
        .when(isnull("invoicedate"), "no_date")
        .when(isnull("invoiceamount") | isnull("awardsales"), "no_amount")
    )
    return invoices.withColumn("reject_reason", reason)


def with_campaign_attributes(df: DataFrame, campaign_col: str) -> DataFrame:
    """Add the campaign's calendar attributes. All of them are null for an invalid campaign."""
    index_col = "campaign_index"
    return df.withColumn(index_col, campaigns.index(campaign_col)).withColumns(
        {
            "month_number": campaigns.month(index_col),
            "quarter_number": campaigns.quarter(index_col),
            "quarter_position": campaigns.position(index_col),
            "ends_quarter": campaigns.quarter_end(index_col) == F.col(index_col),
            "newcomer_cycle": campaigns.newcomer_cycle(index_col),
        }
    )


def invoice_campaign_tags(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tag each invoice with its booked campaign's attributes and the campaign that its date falls in.

    `campaign_offset` is positive when an invoice was booked to a later campaign than its date suggests.
    """
    deduplicated = invoices.selectExpr(
        "invoice_id", "dataset", "purpose", "date(invoicedate) AS day"
    ).distinct()
    tagged = with_campaign_attributes(
        with_dated_campaign(deduplicated, calendar, "day"), "purpose"
    )
    booked_index = F.col("campaign_index")
    tagged = tagged.withColumn(
        "review_campaign", campaigns.label(campaigns.quarter_end(booked_index))
    )
    return with_campaign_end(tagged, calendar, "review_campaign").select(
        "invoice_id",
        "quarter_number",
        "quarter_position",
        "newcomer_cycle",
        campaigns.label(booked_index - 1).alias("previous_campaign"),
        "review_campaign",
        date_add("enddate", 1).alias("review_date"),
        "dated_campaign",
        (booked_index - campaigns.index("dated_campaign")).alias("campaign_offset"),
    )
