"""Approximate aggregations over the invoice journal. Each takes one pass and shuffles only fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tierwright.functions import campaigns
from tierwright.functions.accounts import is_purchase
from tierwright.operators import sales

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def buyer_sketches(invoices: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the buying accounts per market and campaign."""
    purchases = sales.invoiced_sales(invoices.filter(is_purchase()))
    return purchases.groupBy("dataset", "campaign").agg(
        hll_sketch_agg("accountnumber", _SKETCH_BITS).alias("buyers")
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per campaign, per quarter and over all time by merging the sketches."""
    periods = array(
        "campaign", campaigns.quarter_label(campaigns.index("campaign")), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("dataset", "period")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("account_estimate"))
    )


def purchase_quantiles(invoices: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles per market and campaign, as actual purchase amounts with at most 0.1 percent rank error."""
    amounts = percentile_approx(
        "invoiceamount", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    campaign_quantiles = (
        invoices.filter(is_purchase() & campaigns.is_valid("purpose"))
        .groupBy("dataset", col("purpose").alias("campaign"))
        .agg(count("*").alias("purchase_count"), amounts.alias("amount"))
        .withColumn("percentile", lit(list(percentiles)))
    )
    exploded = campaign_quantiles.select(
        "dataset",
        "campaign",
        "purchase_count",
        inline(arrays_zip("percentile", "amount")),
    )
    return exploded.select(
        "dataset", "campaign", "percentile", "purchase_count", "amount"
    )


def heavy_hitter_accounts(invoices: DataFrame, share: float) -> DataFrame:
    """Return every account with at least `share` of its market's invoices, and none with less than half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. The sketch is sized
    to keep that error below `share / 5`, and the cutoff is midway between `share / 2` and `share`.
    """
    top_k = ceil(2 / share)
    max_items_tracked = ceil(20 / share)
    frequent_items = call_function(
        "approx_top_k", col("accountnumber"), lit(top_k), lit(max_items_tracked)
    )
    market_stats = (
        sales.key_by_account(invoices, "invoiceaccount")
        .groupBy("dataset")
        .agg(frequent_items.alias("frequent"), count("*").alias("market_invoices"))
    )
    account_counts = inline("frequent").alias("accountnumber", "invoice_estimate")
    accounts = market_stats.select("dataset", account_counts, "market_invoices")
    return accounts.filter(
        col("invoice_estimate") >= 0.75 * share * col("market_invoices")
    )
