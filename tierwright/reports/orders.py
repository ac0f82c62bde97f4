"""Reports on web-shop orders. All take accepted deliveries, and all but `field_drift` use current order versions."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    size,
    struct,
    substring,
    to_date,
    transform,
    transform_values,
    try_divide,
    when,
)

from tierwright.domain import ORDER_KEY
from tierwright.functions import order_documents, order_map
from tierwright.functions.money import sum_amounts, to_money, total
from tierwright.operators.orders import current_versions
from tierwright.operators.ranking import top_per_group
from tierwright.scratch import materialize


def _currency() -> Column:
    return col("detail.currency")


def find_total_mismatches(orders: DataFrame) -> DataFrame:
    """Find orders whose header subtotal or tax is missing or does not match the sum of their lines to the cent."""
    taxes = flatten(order_map.taxed_parts()["taxLines"])["taxValue"]
    current_orders = current_versions(
        orders,
        subtotal=order_map.subtotal(),
        tax=order_map.tax_amount(),
        lines_total=sum_amounts(transform("detail.line_items", order_map.line_amount)),
        taxes_total=sum_amounts(taxes),
    )
    differences = current_orders.select(
        *ORDER_KEY,
        "lines_total",
        "taxes_total",
        to_money(col("subtotal") - col("lines_total")).alias("subtotal_difference"),
        to_money(col("tax") - col("taxes_total")).alias("tax_difference"),
    )
    return differences.filter(
        "NOT (subtotal_difference <=> 0 AND tax_difference <=> 0)"
    )


def tax_report(orders: DataFrame) -> DataFrame:
    """Aggregate tax and taxable amounts for goods and shipping by market, month, currency, tax type and rate."""
    month = when(
        isnotnull(order_map.created_date()), substring("detail.created_at", 1, 7)
    )
    current_orders = current_versions(
        orders,
        order_month=month,
        orderCurrency=_currency(),
        parts=order_map.taxed_parts(),
    )
    group_cols = ["marketCode", "order_month", "orderCurrency"]
    return (
        current_orders.select(*group_cols, inline("parts"))
        .select(*group_cols, "parent_kind", "parent_amount", inline("taxLines"))
        .groupBy(*group_cols, "parent_kind", "taxType", "taxRate")
        .agg(
            count("*").alias("tax_count"),
            total("taxValue").alias("tax_amount"),
            total("parent_amount").alias("taxed_amount"),
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, rush orders, customers, shipping and revenue by market, day, currency and payment status."""
    current_orders = current_versions(
        orders,
        order_day=order_map.created_date(),
        orderCurrency=_currency(),
        paymentStatus=col("detail.financial_status"),
        customer=col("detail.customer.id"),
        is_rush=order_map.is_rush(),
        shipping=order_map.shipping_total(),
        grand_total=order_map.grand_total(),
    )
    return current_orders.groupBy(
        "marketCode", "order_day", "orderCurrency", "paymentStatus"
    ).agg(
        count("*").alias("order_count"),
        count_if("is_rush").alias("high_priority_count"),
        count_distinct("customer").alias("customer_count"),
        total("shipping").alias("shipping_amount"),
        total("grand_total").alias("grand_total"),
    )


def discount_code_usage(orders: DataFrame) -> DataFrame:
    """Aggregate orders and customers per discount code. An order with several codes counts in full for each."""
    current_orders = current_versions(
        orders,
        orderCurrency=_currency(),
        customer=col("detail.customer.id"),
        codes=order_map.distinct_non_empty_strings("detail.discount_codes.code"),
        discount=order_map.discount_total(),
        grand_total=order_map.grand_total(),
    )
    group_cols = ["marketCode", "orderCurrency", "code"]
    customer_usage = (
        current_orders.withColumn("code", explode("codes"))
        .groupBy(*group_cols, "customer")
        .agg(
            count("*").alias("orders"),
            F.sum("discount").alias("discount"),
            F.sum("grand_total").alias("grand_total"),
        )
    )
    return customer_usage.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        count("customer").alias("customer_count"),
        count(when(col("orders") > 1, col("customer"))).alias("repeat_customers"),
        total("discount").alias("discount_amount"),
        total("grand_total").alias("grand_total"),
    )


def top_items(orders: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` items for each market and currency, ranked by revenue after discount."""

    def project_line(item: Column) -> Column:
        return struct(
            item["sku"].alias("itemId"),
            order_map.quantity(item).alias("units"),
            order_map.line_amount(item).alias("amount"),
        )

    current_orders = current_versions(
        orders,
        orderCurrency=_currency(),
        lines=transform("detail.line_items", project_line),
    )
    group_cols = ["marketCode", "orderCurrency"]
    item_totals = (
        current_orders.select(*ORDER_KEY, "orderCurrency", inline("lines"))
        .filter("itemId != ''")
        .groupBy(*group_cols, "itemId")
        .agg(
            total("amount").alias("net_amount"),
            coalesce(F.sum("units"), lit(0)).alias("units"),
            count_distinct("sourceOrderId").alias("order_count"),
        )
    )
    ranked_items = top_per_group(
        item_totals, group_cols, [desc("net_amount"), "itemId"], top_n
    )
    return ranked_items.select(
        *group_cols, "place", "itemId", "net_amount", "units", "order_count"
    )


def frequent_item_sets(
    orders: DataFrame, min_support: float, min_baskets: int
) -> DataFrame:
    """Find frequent itemsets of two or more items across all markets using parallel FP-growth."""
    current_orders = current_versions(
        orders, items=order_map.distinct_non_empty_strings("detail.line_items.sku")
    )
    baskets = materialize(
        current_orders.select("items").filter(size("items") > 0), "baskets"
    )
    num_baskets = baskets.count()
    min_count = max(ceil(Fraction(str(min_support)) * num_baskets), min_baskets, 1)
    if num_baskets < min_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # Subtract 0.5 so that floating-point error in minSupport cannot change the minimum count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / num_baskets)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter(size("items") > 1).select(
        array_sort("items").alias("item_ids"),
        col("freq").alias("basket_count"),
        try_divide("freq", lit(num_baskets)).alias("support"),
    )


def field_drift(orders: DataFrame) -> DataFrame:
    """Report schema drift: presence count, null count and mapping status of each `detail` field by market and month."""
    detail = from_json("payload", "detail map<string, string>")["detail"]
    null_flags = array_distinct(
        map_entries(transform_values(detail, lambda _, value: isnull(value)))
    )
    month = substring(to_date("sent_at").cast("string"), 1, 7)
    group_cols = ["market_code", "sent_month"]
    counts = (
        orders.select(
            "delivery_id",
            "market_code",
            month.alias("sent_month"),
            null_flags.alias("members"),
        )
        .distinct()
        .select(*group_cols, inline("members").alias("member_name", "is_null"))
        .groupBy(*group_cols, "member_name")
        .agg(count("*").alias("present_count"), count_if("is_null").alias("null_count"))
    )
    counts = materialize(counts, "member-counts")
    # Every accepted delivery has an `id`, so that field's count equals the delivery count.
    delivery_counts = counts.filter("member_name = 'id'").selectExpr(
        *group_cols, "present_count AS delivery_count"
    )
    return counts.join(delivery_counts, group_cols).withColumn(
        "mapped", col("member_name").isin(list(order_documents.DETAIL_LAYOUT))
    )
