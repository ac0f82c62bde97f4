"""Individual order mapping steps applied to all accepted deliveries, for checking each against the shop's data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, inline

from tierwright.functions import order_map
from tierwright.operators import orders
from tierwright.plans.inputs import read_accepted_orders
from tierwright.plans.orders.jobs import order_canonical, order_headers, order_lines


def order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields mapped from the shop's source document."""
    amount_cols = ["orderSubtotalAmount", "orderTaxAmount"]
    return order_headers(spark, data_dir).select(
        "delivery_id", *order_map.HEADER_FIELD_MAPPING, *amount_cols
    )


def order_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market code and order system ID assigned to each order."""
    return order_headers(spark, data_dir).select(
        "delivery_id", "sourceOrderId", "marketCode", "targetOrderId"
    )


def order_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canonical order's default values for fields that the shop did not send."""
    return order_canonical(spark, data_dir).selectExpr(
        "delivery_id",
        "orderStatus",
        "orderType",
        "orderVersion",
        "orderChannel.channelName",
        "orderChannel.channelCode",
        "get(orderLines.unitOfMeasure, 0) AS unitOfMeasure",
        "channelSpecificData[0].propertyValue AS orderPriority",
    )


def order_line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's quantity, and its prices and amounts before and after discount."""
    return order_lines(spark, data_dir).drop(
        "sourceOrderLineId", "itemId", "orderLineStatus", "unitOfMeasure"
    )


def _explode_tax_lines(
    spark: SparkSession, data_dir: str, parent_lines: Column, position_col: str
) -> DataFrame:
    exploded_df = orders.explode_with_position(
        read_accepted_orders(spark, data_dir), parent_lines, position_col
    )
    return exploded_df.select("delivery_id", position_col, inline("taxLines"))


def order_line_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax lines for each order line."""
    return _explode_tax_lines(spark, data_dir, order_map.order_lines(), "line_number")


def order_charge_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax lines for each shipping charge."""
    return _explode_tax_lines(
        spark, data_dir, order_map.charge_lines(), "charge_number"
    )


def order_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence IDs assigned within each order. Numbering restarts at 1 in every array."""
    return order_canonical(spark, data_dir).select(
        "delivery_id",
        col("chargeLines.chargeLineId").alias("charge_ids"),
        flatten("orderLines.taxLines")["taxLineId"].alias("line_tax_ids"),
        flatten("chargeLines.taxLines")["taxLineId"].alias("charge_tax_ids"),
    )


def order_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's subtotal, shipping amount and grand total."""
    total_cols = {
        "orderSubtotalAmount": order_map.subtotal(),
        "shipping_amount": order_map.shipping_total(),
        "orderGrandTotal": order_map.grand_total(),
    }
    return orders.project(read_accepted_orders(spark, data_dir), total_cols)


def order_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's shipping priority."""
    return orders.project(
        read_accepted_orders(spark, data_dir), {"orderPriority": order_map.priority()}
    )
