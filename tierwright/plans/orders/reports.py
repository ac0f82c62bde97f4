"""Reports on web-shop orders."""

from pyspark.sql import DataFrame, SparkSession

from tierwright.operators.orders import accepted
from tierwright.plans.inputs import read_accepted_orders
from tierwright.reports import orders
from tierwright.sources.tables import read_table


def order_totals_check(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return current orders whose header subtotal or tax does not match their line totals."""
    return orders.find_total_mismatches(read_accepted_orders(spark, data_dir, market))


def order_tax_report(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Aggregate tax on goods and shipping by market, month, currency, type and rate."""
    return orders.tax_report(read_accepted_orders(spark, data_dir, market))


def order_daily_revenue(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Aggregate daily order counts, customer counts and revenue by market, currency and payment status."""
    return orders.daily_revenue(read_accepted_orders(spark, data_dir, market))


def discount_code_usage(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the order count, customer count and total discount amount per discount code."""
    return orders.discount_code_usage(read_accepted_orders(spark, data_dir, market))


def top_items(
    spark: SparkSession, data_dir: str, top_n: int = 20, market: str | None = None
) -> DataFrame:
    """Return each market's best-selling items, ranked by revenue after discount."""
    return orders.top_items(read_accepted_orders(spark, data_dir, market), top_n)


def frequent_item_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.005, min_baskets: int = 3
) -> DataFrame:
    """Find frequent itemsets (items often ordered together) as candidates for bundles."""
    return orders.frequent_item_sets(
        read_accepted_orders(spark, data_dir), min_support, min_baskets
    )


def order_field_drift(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """List the order fields the shop sent each month, to detect schema drift: new, removed or unmapped fields."""
    return orders.field_drift(
        accepted(read_table(spark, data_dir, "shop_orders", market))
    )
