"""Award sales per account, from the invoice journal and from the sales booked at each close.

Both tables are pre-aggregated by account before any shuffle join, so an account with a large share
of the invoices does not skew the join.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit

from tierwright.domain import (
    ACCOUNT_KEY,
    ACCOUNT_NUMBER_FIRST_KEY,
    CAMPAIGN_PATTERN,
    Campaign,
)
from tierwright.functions import campaigns
from tierwright.functions.accounts import is_purchase, normalize_account_number
from tierwright.functions.columns import holds
from tierwright.functions.cycles import CYCLE_LENGTH, closed_window_start
from tierwright.functions.money import total
from tierwright.operators.journal import filter_dated_from
from tierwright.operators.population import LEDGER_ACCOUNT_KEY
from tierwright.operators.settings import earliest_cutoff_day, with_inactivity_cutoff
from tierwright.operators.skew import fits_broadcast, prefilter_by_keys

OPEN_CAMPAIGN_KEY = [*LEDGER_ACCOUNT_KEY, "currcamp"]
# If the worklist has more distinct campaigns than this, fall back to a full scan of the sales tables.
MAX_LISTED_CAMPAIGNS = 200


def key_by_account(df: DataFrame, account_col: str = "accountnumber") -> DataFrame:
    """Set `accountnumber` to the trimmed account number and drop rows where it is null."""
    return df.withColumn("accountnumber", normalize_account_number(account_col)).filter(
        "accountnumber IS NOT NULL"
    )


def filter_valid_campaigns(df: DataFrame, campaign_col: str = "campaign") -> DataFrame:
    """Keep rows with a valid campaign and add its sequence number as `campaign_index`."""
    valid_df = df.filter(campaigns.is_valid(campaign_col))
    return valid_df.withColumn("campaign_index", campaigns.index_of_valid(campaign_col))


def filter_campaign_range(df: DataFrame, start: Campaign, end: Campaign) -> DataFrame:
    """Filter `campaign` to an inclusive range by string comparison. The predicate is pushed down to the scan."""
    return df.filter(col("campaign").between(str(start), str(end)))


def booked_sales(campaign_sales: DataFrame) -> DataFrame:
    """Return booked sales that have an account number and a valid campaign."""
    return filter_valid_campaigns(key_by_account(campaign_sales))


def invoiced_sales(invoices: DataFrame) -> DataFrame:
    """Return invoices that have an account number and a valid campaign, renaming `purpose` to `campaign`."""
    return filter_valid_campaigns(
        key_by_account(invoices, "invoiceaccount").withColumnRenamed(
            "purpose", "campaign"
        )
    )


def dated_purchases(invoices: DataFrame) -> DataFrame:
    """Return purchases that have an account number and a date. Journal rows are not deduplicated."""
    purchases = key_by_account(
        invoices.filter(is_purchase()).filter("invoicedate IS NOT NULL"),
        "invoiceaccount",
    )
    return purchases.select("invoice_id", *ACCOUNT_KEY, "invoicedate", "invoiceamount")


def sales_per_campaign(campaign_sales: DataFrame) -> DataFrame:
    """Sum booked sales as `amount` per account and `campaign_index`."""
    return (
        booked_sales(campaign_sales)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "campaign_index")
        .agg(total("awardsales").alias("amount"))
    )


def sales_per_quarter(campaign_sales: DataFrame) -> DataFrame:
    """Sum booked sales as `amount` per account and `quarter_end`, the index of the quarter's last campaign."""
    quarter_end = campaigns.quarter_end("campaign_index").alias("quarter_end")
    return (
        booked_sales(campaign_sales)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, quarter_end)
        .agg(total("awardsales").alias("amount"))
    )


def sales_in_quarter(campaign_sales: DataFrame, quarter_end: Campaign) -> DataFrame:
    """Return the total `amount` for each account with booked sales in the given quarter."""
    quarter_sales = filter_campaign_range(
        campaign_sales, quarter_end - (CYCLE_LENGTH - 1), quarter_end
    )
    return (
        booked_sales(quarter_sales)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .agg(total("awardsales").alias("amount"))
    )


def review_window_sales(campaign_sales: DataFrame, campaign: Campaign) -> DataFrame:
    """Return `window_sales` for each account with booked sales in the closing campaign or the two before it."""
    sales_in_window = filter_campaign_range(
        campaign_sales, campaign - (CYCLE_LENGTH - 1), campaign
    )
    return (
        key_by_account(sales_in_window)
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .agg(total("awardsales").alias("window_sales"))
    )


def is_queued_campaign(
    campaign_col: str, queue: DataFrame, queue_col: str, or_previous: bool = False
) -> Column:
    """Build a pushdown predicate that skips campaigns not present in the queue's `queue_col`.

    False positives are possible. The queue's campaigns are collected eagerly into an IN list, since their minimum
    is a poor lower bound: one mistyped campaign in the queue, or in each file, would prevent data skipping.
    """
    campaign_rows = (
        queue.select(queue_col)
        .filter(isnotnull(queue_col))
        .distinct()
        .take(MAX_LISTED_CAMPAIGNS + 1)
    )
    if len(campaign_rows) > MAX_LISTED_CAMPAIGNS:
        return lit(True)
    names = sorted(name for (name,) in campaign_rows)
    is_queued = col(campaign_col).isin(names)
    if or_previous and (
        valid_names := [name for name in names if re.fullmatch(CAMPAIGN_PATTERN, name)]
    ):
        return is_queued | col(campaign_col).between(
            str(Campaign.parse(valid_names[0]) - 1), valid_names[-1]
        )
    return is_queued


def filter_current_cycle_bookings(
    campaign_sales: DataFrame, queue: DataFrame
) -> DataFrame:
    """Key booked sales by `LEDGER_ACCOUNT_KEY`, pruning campaigns outside all queued accounts' current cycles."""
    recent_sales = campaign_sales.filter(
        is_queued_campaign("campaign", queue, "lastcampend", or_previous=True)
    )
    return recent_sales.withColumnRenamed("accountnumber", "ledger_number")


def filter_open_campaign_invoices(invoices: DataFrame, queue: DataFrame) -> DataFrame:
    """Key invoices by `LEDGER_ACCOUNT_KEY`, pruning campaigns that are not open for any queued account."""
    recent_invoices = invoices.filter(is_queued_campaign("purpose", queue, "currcamp"))
    return recent_invoices.withColumnRenamed("invoiceaccount", "ledger_number")


def closed_sales_in_window(queue: DataFrame, campaign_sales: DataFrame) -> DataFrame:
    """Sum each queued account's booked sales over the closed campaigns of its current cycle as `closed_sales`."""
    windows = queue.select(
        *LEDGER_ACCOUNT_KEY, closed_window_start().alias("window_start"), "lastcampend"
    )
    windows = windows.filter("window_start IS NOT NULL").distinct()
    bookings = filter_current_cycle_bookings(campaign_sales, queue)
    if fits_broadcast(windows):
        windows = broadcast(windows)
    else:
        bookings = bookings.groupBy(*LEDGER_ACCOUNT_KEY, "campaign").agg(
            F.sum("awardsales").alias("awardsales")
        )
    return (
        bookings.join(windows, LEDGER_ACCOUNT_KEY)
        .filter("campaign BETWEEN window_start AND lastcampend")
        .groupBy(*LEDGER_ACCOUNT_KEY)
        .agg(total("awardsales").alias("closed_sales"))
    )


def open_campaign_sales(queue: DataFrame, invoices: DataFrame) -> DataFrame:
    """Aggregate `open_sales` and `open_invoices` by `OPEN_CAMPAIGN_KEY`, including invoices of any type or sign."""
    recent_invoices = filter_open_campaign_invoices(invoices, queue).withColumnRenamed(
        "purpose", "currcamp"
    )
    return (
        prefilter_by_keys(recent_invoices, queue, OPEN_CAMPAIGN_KEY)
        .groupBy(*OPEN_CAMPAIGN_KEY)
        .agg(count("*").alias("open_invoices"), total("awardsales").alias("open_sales"))
    )


def recent_purchases(
    invoices: DataFrame, market_params: DataFrame, run_date: date
) -> DataFrame:
    """Return purchases after their market's inactivity `cutoff`. The earliest cutoff is pushed down to the scan."""
    candidates = filter_dated_from(
        invoices.filter(is_purchase()), earliest_cutoff_day(market_params, run_date)
    )
    return with_inactivity_cutoff(candidates, market_params, run_date).filter(
        "invoicedate > cutoff"
    )


def with_recent_purchase(
    queue: DataFrame,
    invoices: DataFrame,
    market_params: DataFrame,
    run_date: date,
    asked: DataFrame | None = None,
) -> DataFrame:
    """Add `bought_recently`, true if the account has a purchase after its market's inactivity cutoff.

    `asked` optionally gives the queue rows that need the flag. All other rows may then get false negatives.
    """
    purchases = recent_purchases(invoices, market_params, run_date).withColumnRenamed(
        "invoiceaccount", "ledger_number"
    )
    if asked is not None:
        purchases = prefilter_by_keys(purchases, asked, LEDGER_ACCOUNT_KEY)
    buyers = purchases.groupBy(*LEDGER_ACCOUNT_KEY).agg(
        lit(True).alias("bought_recently")
    )
    return queue.join(buyers, LEDGER_ACCOUNT_KEY, "left").withColumn(
        "bought_recently", holds("bought_recently")
    )
