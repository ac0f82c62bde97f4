"""Column expressions that map a web shop order's `detail` to the canonical order schema.

Arrays are transformed with higher-order functions rather than exploded and regrouped, which avoids a shuffle.
Numeric fields in `detail` may be validated strings or already cast.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from tierwright import schemas
from tierwright.functions.columns import ColumnOrName, as_column, holds
from tierwright.functions.money import sum_amounts, to_money, coalesce_zero
from tierwright.functions.order_documents import AMOUNT, QUANTITY, RATE, read_number
from tierwright.schemas import FRACTION, INT, STRING, build_struct


@dataclass(frozen=True)
class OrderDefaults:
    """Default values for fields that the order system requires but the shop does not send."""

    order_status: str = "new"
    order_type: str = "standard"
    order_version: str = "1"
    channel_name: str = "Shopify"
    channel_code: str = "SHP"
    unit_of_measure: str = "EA"
    priority: str = "NORMAL"


DEFAULTS = OrderDefaults()

# An order gets RUSH_PRIORITY if a shipping title contains one of these phrases (case-insensitive).
RUSH_PHRASES = ("next day", "express")
RUSH_PRIORITY = "HIGH"

# Property keys used in `channelSpecificData`.
PRIORITY_KEY = "orderPriority"
DISCOUNT_KEY = "discountCode"

# Header fields copied as strings, mapped to their source paths in `detail`.
HEADER_FIELD_MAPPING = {
    "sourceOrderId": "id",
    "orderNumber": "name",
    "orderCurrency": "currency",
    "createdDateTime": "created_at",
    "customerAccount": "customer.id",
    "paymentStatus": "financial_status",
    "paymentMethod": "gateway",
}

_MONEY = schemas.AMOUNT
_TAX_LINES = ArrayType(
    build_struct(taxLineId=INT, taxType=STRING, taxValue=_MONEY, taxRate=FRACTION)
)

CANONICAL_ORDER_SCHEMA = build_struct(
    targetOrderId=STRING,
    **dict.fromkeys(HEADER_FIELD_MAPPING, STRING),
    orderStatus=STRING,
    orderType=STRING,
    orderVersion=STRING,
    orderSubtotalAmount=_MONEY,
    orderTaxAmount=_MONEY,
    orderGrandTotal=_MONEY,
    orderChannel=build_struct(
        marketCode=STRING, channelName=STRING, channelCode=STRING
    ),
    orderLines=ArrayType(
        build_struct(
            sourceOrderLineId=STRING,
            itemId=STRING,
            orderLineStatus=STRING,
            orderedQuantity=INT,
            unitOfMeasure=STRING,
            linePricing=build_struct(regularNetPrice=_MONEY, offerNetPrice=_MONEY),
            orderedLineAmount=_MONEY,
            deliveredLineAmount=_MONEY,
            taxLines=_TAX_LINES,
        )
    ),
    chargeLines=ArrayType(
        build_struct(
            chargeLineId=INT,
            chargeType=STRING,
            chargeNetValue=_MONEY,
            taxLines=_TAX_LINES,
        )
    ),
    channelSpecificData=ArrayType(
        build_struct(propertyKey=STRING, propertyValue=STRING)
    ),
)


def _build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _array_or_empty(array: ColumnOrName) -> Column:
    return coalesce(array, F.array())


def price(element: Column) -> Column:
    """Return the unit price of a line item or the price of a shipping charge."""
    return read_number(element["price_set"]["presentment_money"]["amount"], AMOUNT)


def quantity(item: Column) -> Column:
    return read_number(item["quantity"], QUANTITY)


def line_discount(item: Column) -> Column:
    return coalesce_zero(
        read_number(item["total_discount_set"]["shop_money"]["amount"], AMOUNT)
    )


def line_amount(item: Column) -> Column:
    """Return the line total after discount. Assumes the price and discount are in the same currency."""
    return to_money(quantity(item) * price(item) - line_discount(item))


def tax_lines(element: Column) -> Column:
    """Build the tax lines of a line item or charge, numbered from 1. Taxes are copied, never recalculated."""
    return transform(
        _array_or_empty(element["tax_lines"]),
        lambda tax, index: _build_struct(
            taxLineId=index + 1,
            taxType=tax["title"],
            taxValue=read_number(tax["price"], AMOUNT),
            taxRate=read_number(tax["rate"], RATE),
        ),
    )


def order_lines(defaults: OrderDefaults = DEFAULTS) -> Column:
    """Build the order lines. The offer price is the discounted unit price, or null if the quantity is 0."""

    def build_order_line(item: Column) -> Column:
        ordered_quantity = quantity(item)
        amount = line_amount(item)
        offer_price = to_money(try_divide(amount, ordered_quantity))
        return _build_struct(
            sourceOrderLineId=item["id"],
            itemId=item["sku"],
            orderLineStatus=item["fulfillment_status"],
            orderedQuantity=ordered_quantity,
            unitOfMeasure=lit(defaults.unit_of_measure),
            linePricing=_build_struct(
                regularNetPrice=price(item), offerNetPrice=offer_price
            ),
            orderedLineAmount=amount,
            deliveredLineAmount=amount,
            taxLines=tax_lines(item),
        )

    return transform(_array_or_empty("detail.line_items"), build_order_line)


def charge_lines() -> Column:
    return transform(
        _array_or_empty("detail.shipping_lines"),
        lambda shipping_line, index: _build_struct(
            chargeLineId=index + 1,
            chargeType=shipping_line["title"],
            chargeNetValue=price(shipping_line),
            taxLines=tax_lines(shipping_line),
        ),
    )


def taxed_parts() -> Column:
    """Return an array of the order's lines and charges, each with its kind, number, taxable amount and `taxLines`."""

    def build_parts(
        array_column: str, kind: str, get_amount: Callable[[Column], Column]
    ) -> Column:
        return transform(
            _array_or_empty(array_column),
            lambda part, index: _build_struct(
                parent_kind=lit(kind),
                parent_number=index + 1,
                parent_amount=get_amount(part),
                taxLines=tax_lines(part),
            ),
        )

    return concat(
        build_parts("detail.line_items", "line", line_amount),
        build_parts("detail.shipping_lines", "charge", price),
    )


def subtotal() -> Column:
    return read_number(col("detail.subtotal_price"), AMOUNT)


def tax_amount() -> Column:
    return read_number(col("detail.total_tax"), AMOUNT)


def shipping_total() -> Column:
    return sum_amounts(transform("detail.shipping_lines", price))


def discount_total() -> Column:
    return sum_amounts(transform("detail.line_items", line_discount))


def grand_total() -> Column:
    """Return the subtotal plus shipping. Tax is excluded and reported separately."""
    return to_money(subtotal() + shipping_total())


def line_count() -> Column:
    return size(_array_or_empty("detail.line_items"))


def is_rush() -> Column:
    rush_pattern = "(?i)" + "|".join(map(re.escape, RUSH_PHRASES))
    return holds(
        exists("detail.shipping_lines.title", lambda title: title.rlike(rush_pattern))
    )


def priority(defaults: OrderDefaults = DEFAULTS) -> Column:
    return when(is_rush(), RUSH_PRIORITY).otherwise(defaults.priority)


def channel_properties(defaults: OrderDefaults = DEFAULTS) -> Column:
    """Build the priority property, then one per discount code. Keys can repeat, so this is an array, not a map."""

    def build_property(key: str, value: Column) -> Column:
        return _build_struct(propertyKey=lit(key), propertyValue=value)

    discounts = transform(
        _array_or_empty("detail.discount_codes.code"),
        lambda code: build_property(DISCOUNT_KEY, code),
    )
    return concat(F.array(build_property(PRIORITY_KEY, priority(defaults))), discounts)


def header(
    defaults: OrderDefaults = DEFAULTS, target_id: ColumnOrName | None = None
) -> dict[str, Column]:
    """Return the canonical order's non-array columns, keyed by field name.

    `target_id` is the ID used by the order system. It defaults to the market code and the shop's order ID.
    """
    if target_id is None:
        target_id = concat_ws("-", "market_code", "detail.id")
    return {
        "targetOrderId": as_column(target_id).cast("string"),
        **{
            name: col(f"detail.{source_path}")
            for name, source_path in HEADER_FIELD_MAPPING.items()
        },
        "orderStatus": lit(defaults.order_status),
        "orderType": lit(defaults.order_type),
        "orderVersion": lit(defaults.order_version),
        "orderSubtotalAmount": subtotal(),
        "orderTaxAmount": tax_amount(),
        "orderGrandTotal": grand_total(),
        "orderChannel": _build_struct(
            marketCode=col("market_code"),
            channelName=lit(defaults.channel_name),
            channelCode=lit(defaults.channel_code),
        ),
    }


def created_date() -> Column:
    """Return the order date in the shop's time zone, or null if the date is invalid."""
    return regexp_extract(
        "detail.created_at", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    ).try_cast("date")


def distinct_non_empty_strings(strings: ColumnOrName) -> Column:
    """Deduplicate an array of strings and drop null and empty values."""
    return array_except(_array_or_empty(strings), F.array(lit(None), lit("")))
