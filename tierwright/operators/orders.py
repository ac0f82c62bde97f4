"""Transform web-shop deliveries into canonical orders. Everything before `current_versions` also supports streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, isnull, posexplode, when

from tierwright.domain import ORDER_KEY
from tierwright.functions import order_documents as documents
from tierwright.functions import order_map
from tierwright.functions.columns import ColumnOrName, holds
from tierwright.functions.order_map import DEFAULTS, OrderDefaults
from tierwright.operators.merge import latest_per_key
from tierwright.operators.skew import repartition_if_small

# The most recently sent version is current, regardless of arrival order; the delivery id breaks ties.
ORDER_VERSION = ["sent_at", "delivery_id"]


def _with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, using `explode` to stop Spark from inlining it into every filter that references it."""
    return df.withColumn(name, explode(array(expr)))


def _parse_payloads(deliveries: DataFrame) -> DataFrame:
    df = _with_column_computed_once(
        repartition_if_small(deliveries, "delivery_id"),
        "parsed",
        documents.parse(col("payload")),
    )
    parsed = col("parsed")
    return df.withColumns(
        {
            "well_formed": documents.is_well_formed(parsed),
            "detail": documents.detail(parsed),
        }
    )


def _with_reject_reason(df: DataFrame) -> DataFrame:
    reason = (
        when(~col("well_formed"), "malformed")
        .when(~holds(col("detail.id") != ""), "no_id")
        .when(documents.has_invalid_number("detail"), "bad_amount")
    )
    return df.withColumn("reject_reason", reason).drop("parsed", "well_formed")


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each payload once and add `detail` (with string values) and `reject_reason` (null if valid)."""
    return _with_reject_reason(_parse_payloads(deliveries))


def repair_and_validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Normalize decimal commas in amounts, then validate as in `validate_deliveries`. The raw payload is unchanged."""
    repaired = _with_column_computed_once(
        _parse_payloads(deliveries),
        "detail",
        documents.normalize_decimal_separators(col("detail")),
    )
    return _with_reject_reason(repaired)


def is_accepted() -> Column:
    return isnull("reject_reason")


def accepted(deliveries: DataFrame) -> DataFrame:
    """Return valid deliveries with their parsed `detail`. Duplicates are not removed."""
    return validate_deliveries(deliveries).filter(is_accepted()).drop("reject_reason")


def canonical_fields(
    defaults: OrderDefaults = DEFAULTS, target_id: ColumnOrName | None = None
) -> dict[str, Column]:
    """Map every canonical order field to a column expression over an accepted delivery."""
    return {
        **order_map.header(defaults, target_id),
        "orderLines": order_map.order_lines(defaults),
        "chargeLines": order_map.charge_lines(),
        "channelSpecificData": order_map.channel_properties(defaults),
    }


def project(
    orders: DataFrame, fields: dict[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Select `delivery_id`, any `passthrough_cols` and the given fields."""
    return orders.select(
        "delivery_id",
        *passthrough_cols,
        *(expr.alias(name) for name, expr in fields.items()),
    )


def canonical_orders(
    orders: DataFrame,
    defaults: OrderDefaults = DEFAULTS,
    target_id: ColumnOrName | None = None,
) -> DataFrame:
    """Return one nested canonical order per accepted delivery."""
    return project(orders, canonical_fields(defaults, target_id))


def to_canonical_or_rejected(
    validated: DataFrame,
    defaults: OrderDefaults = DEFAULTS,
    target_id: ColumnOrName | None = None,
) -> DataFrame:
    """Prepare validated deliveries for separate outputs: the canonical order if accepted, otherwise the raw payload."""
    is_valid = is_accepted()
    mapped_fields = {
        name: when(is_valid, expr)
        for name, expr in canonical_fields(defaults, target_id).items()
    }
    return validated.withColumns(
        {**mapped_fields, "payload": when(~is_valid, col("payload"))}
    ).drop("detail")


def to_typed_or_rejected(validated: DataFrame) -> DataFrame:
    """Prepare validated deliveries for separate outputs: the typed `detail` if accepted, otherwise the raw payload."""
    is_valid = is_accepted()
    return validated.withColumns(
        {
            "detail": when(is_valid, documents.cast_numeric_fields(col("detail"))),
            "payload": when(~is_valid, col("payload")),
        }
    )


def order_versions(orders: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Select the order key, version columns and given fields from accepted deliveries."""
    key_fields = {"marketCode": col("market_code"), "sourceOrderId": col("detail.id")}
    return project(orders, key_fields | fields, "sent_at")


def current_versions(orders: DataFrame, **fields: Column) -> DataFrame:
    """Return the given fields for each order's latest version, projecting first to avoid shuffling unused columns."""
    return latest_per_key(order_versions(orders, fields), ORDER_KEY, ORDER_VERSION)


def explode_with_position(
    orders: DataFrame, array_col: Column, position_col: str
) -> DataFrame:
    """Explode an array of structs into rows with `delivery_id`, the 1-based position and the struct's fields."""
    elements = orders.select(
        "delivery_id", posexplode(array_col).alias("before", "element")
    )
    return elements.selectExpr(
        "delivery_id", f"before + 1 AS {position_col}", "element.*"
    )


def header_table(orders: DataFrame, defaults: OrderDefaults = DEFAULTS) -> DataFrame:
    return (
        project(orders, order_map.header(defaults))
        .select("*", "orderChannel.*")
        .drop("orderChannel")
    )


def line_table(orders: DataFrame, defaults: OrderDefaults = DEFAULTS) -> DataFrame:
    return explode_with_position(
        orders, order_map.order_lines(defaults), "line_number"
    ).select(
        "delivery_id",
        "line_number",
        "sourceOrderLineId",
        "itemId",
        "orderLineStatus",
        "orderedQuantity",
        "unitOfMeasure",
        "linePricing.*",
        "orderedLineAmount",
        "deliveredLineAmount",
    )


def charge_table(orders: DataFrame) -> DataFrame:
    return orders.select("delivery_id", inline(order_map.charge_lines())).drop(
        "taxLines"
    )


def tax_table(orders: DataFrame) -> DataFrame:
    taxed_parts = orders.select("delivery_id", inline(order_map.taxed_parts()))
    return taxed_parts.select(
        "delivery_id", "parent_kind", "parent_number", inline("taxLines")
    )


def property_table(orders: DataFrame, defaults: OrderDefaults = DEFAULTS) -> DataFrame:
    return explode_with_position(
        orders, order_map.channel_properties(defaults), "entry_number"
    )
