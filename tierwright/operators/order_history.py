"""Derive stable order ids and per-version changes from each order's delivery history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tierwright.domain import ORDER_KEY
from tierwright.functions import order_map
from tierwright.functions.money import coalesce_zero, total
from tierwright.operators.orders import (
    ORDER_VERSION,
    canonical_fields,
    order_versions,
    project,
)
from tierwright.operators.ranking import with_group_row_number, top_per_group
from tierwright.operators.skew import join_lookup, prefilter_by_keys
from tierwright.scratch import materialize

_ARRIVAL_ORDER = ["received_at", "delivery_id"]


def compute_amendments(orders: DataFrame) -> DataFrame:
    """Return one row for each item that an order version adds, removes or changes in quantity or amount.

    Each line is added to its own version and subtracted from the next, so a single aggregation yields all deltas.
    """

    def select_line_fields(line: Column) -> Column:
        return struct(
            *(
                line[name].alias(name)
                for name in ("itemId", "orderedQuantity", "orderedLineAmount")
            )
        )

    projected = materialize(
        order_versions(
            orders, {"lines": transform(order_map.order_lines(), select_line_fields)}
        ),
        "versions",
    )
    versions = materialize(
        with_group_row_number(projected, ORDER_KEY, ORDER_VERSION, "version_number"),
        "numbered-versions",
    )
    version_key = [*ORDER_KEY, "version_number"]
    is_new = col("sign") == 1
    changes = (
        versions.select(*version_key, inline("lines"))
        .withColumn("sign", explode(array(lit(1), lit(-1))))
        .withColumn("version_number", col("version_number") + (~is_new).cast("int"))
        .groupBy(*version_key, "itemId")
        .agg(
            when(bool_and(is_new), "added")
            .when(bool_or(is_new), "changed")
            .otherwise("removed")
            .alias("kind"),
            coalesce_zero(expr("sum(sign * orderedQuantity)")).alias("quantity_change"),
            total(expr("sign * orderedLineAmount")).alias("amount_change"),
        )
        .filter("kind != 'changed' OR quantity_change != 0 OR amount_change != 0")
    )
    return changes.join(
        versions.select(*version_key, "delivery_id"), version_key
    ).select(
        *ORDER_KEY,
        col("version_number").cast("int"),
        "delivery_id",
        "itemId",
        "kind",
        "quantity_change",
        "amount_change"
    )


def arrivals(orders: DataFrame) -> DataFrame:
    """Add the order key to accepted deliveries and deduplicate by `delivery_id`, keeping the earliest received."""
    keyed = order_versions(
        orders, {name: col(name) for name in ("received_at", "market_code", "detail")}
    )
    return top_per_group(keyed, ["delivery_id"], ["received_at"], 1).drop("place")


def assign_new_order_ids(deliveries: DataFrame, register: DataFrame) -> DataFrame:
    """Assign ids to orders missing from the register, continuing each market's sequence in arrival order."""
    first_deliveries = top_per_group(
        deliveries.select(*ORDER_KEY, *_ARRIVAL_ORDER), ORDER_KEY, _ARRIVAL_ORDER, 1
    ).drop("place")
    new_orders = materialize(
        first_deliveries.join(
            prefilter_by_keys(register, deliveries, ORDER_KEY), ORDER_KEY, "left_anti"
        ),
        "new-orders",
    )
    last_serials = materialize(
        register.groupBy("marketCode").agg(F.max("order_serial").alias("last")),
        "last-serials",
    )
    numbered = join_lookup(
        with_group_row_number(new_orders, ["marketCode"], _ARRIVAL_ORDER, "number"),
        last_serials,
        ["marketCode"],
        "left",
    )
    serial = coalesce_zero("last") + col("number")
    target_id = concat_ws("-", "marketCode", serial)
    return numbered.select(
        *ORDER_KEY, serial.alias("order_serial"), target_id.alias("targetOrderId")
    )


def stamped_orders(deliveries: DataFrame, register: DataFrame) -> DataFrame:
    """Map each delivery to a canonical order, looking up its `targetOrderId` in the register."""
    registered = join_lookup(
        deliveries, prefilter_by_keys(register, deliveries, ORDER_KEY), ORDER_KEY
    )
    return project(
        registered, canonical_fields(target_id="targetOrderId"), "marketCode"
    )
