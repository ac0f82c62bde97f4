"""Jobs that ingest web-shop orders, maintain their current versions and export them to the order system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tierwright.defaults import LAST_ORDER_LOAD
from tierwright.domain import ORDER_KEY
from tierwright.functions import order_map
from tierwright.functions.columns import parse_optional_expression
from tierwright.functions.times import timestamp_ntz_literal
from tierwright.operators import order_history, orders
from tierwright.operators.merge import filter_newer_than_stored, union_all
from tierwright.operators.skew import join_lookup
from tierwright.plans.inputs import read_accepted_orders
from tierwright.scratch import materialize, new_scratch_path
from tierwright.sources.documents import read_order_documents, write_order_documents
from tierwright.sources.outputs import (
    CURRENT_ORDERS,
    ORDER_QUARANTINE,
    ORDER_REGISTER,
    RECOVERED_ORDERS,
    STAMPED_ORDERS,
    TYPED_ORDERS,
)
from tierwright.sources.store import Store, open_store
from tierwright.sources.tables import read_table


def order_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store valid deliveries as typed orders, quarantine the rest, and return each delivery's validation result."""
    validated_df = orders.validate_deliveries(
        read_table(spark, data_dir, "shop_orders")
    )
    store = open_store(spark, data_dir, out_dir)
    accepted, rejected = store.write_apart(
        orders.to_typed_or_rejected(validated_df), ~orders.is_accepted()
    )
    store.publish({TYPED_ORDERS: accepted, ORDER_QUARANTINE: rejected})
    summary_cols = {
        "sourceOrderId": col("detail.id"),
        "line_count": order_map.line_count(),
    }
    return union_all(
        [
            store.read(ORDER_QUARANTINE).select(
                "delivery_id", "market_code", "reject_reason"
            ),
            orders.project(store.read(TYPED_ORDERS), summary_cols, "market_code"),
        ]
    )


def _merge_load(store: Store, deliveries: DataFrame) -> None:
    """Upsert a batch of deliveries into the current orders table, ignoring stale and duplicate versions."""
    versions = orders.order_versions(
        orders.accepted(deliveries), orders.canonical_fields()
    )
    newer_versions = filter_newer_than_stored(
        versions, store.read(CURRENT_ORDERS), ORDER_KEY, orders.ORDER_VERSION
    )
    store.publish({CURRENT_ORDERS: newer_versions})


def order_current_merge(
    spark: SparkSession,
    data_dir: str,
    loaded_until: datetime = LAST_ORDER_LOAD,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert deliveries received at or after `loaded_until` into the current orders table, and list its orders.

    If the table does not exist yet, it is first backfilled from the earlier deliveries.
    """
    deliveries = read_table(spark, data_dir, "shop_orders")
    is_new = col("received_at") >= timestamp_ntz_literal(loaded_until)
    store = open_store(spark, data_dir, out_dir)
    if not store.holds(CURRENT_ORDERS):
        _merge_load(store, deliveries.filter(~is_new))
    _merge_load(store, deliveries.filter(is_new))
    return store.read(CURRENT_ORDERS).select(
        *ORDER_KEY,
        "delivery_id",
        "sent_at",
        "customerAccount",
        "paymentStatus",
        "orderGrandTotal",
        size("orderLines").alias("line_count"),
    )


def _register_load(store: Store, deliveries: DataFrame) -> None:
    """Atomically register a batch's new orders and store its new deliveries with their order IDs."""
    new_deliveries = deliveries.join(
        store.read(STAMPED_ORDERS), "delivery_id", "left_anti"
    )
    arrivals = materialize(order_history.arrivals(new_deliveries), "arrivals")
    register = store.read(ORDER_REGISTER)
    if arrivals.isEmpty():
        return
    staged_ids = store.write(
        ORDER_REGISTER, order_history.assign_new_order_ids(arrivals, register)
    )
    orders_with_ids = order_history.stamped_orders(
        arrivals, register.union(store.read_written(ORDER_REGISTER, staged_ids))
    )
    store.publish({ORDER_REGISTER: staged_ids, STAMPED_ORDERS: orders_with_ids})


def order_id_register(
    spark: SparkSession,
    data_dir: str,
    loaded_until: datetime = LAST_ORDER_LOAD,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign each order a permanent order system ID, and store every version's canonical order with that ID.

    IDs are sequential and gapless within each market, ordered by first arrival. Deliveries received at or after
    `loaded_until` are loaded; if the register does not exist yet, it is first backfilled from the earlier ones.
    """
    deliveries = read_accepted_orders(spark, data_dir)
    is_new = col("received_at") >= timestamp_ntz_literal(loaded_until)
    store = open_store(spark, data_dir, out_dir)
    if not store.holds(ORDER_REGISTER):
        _register_load(store, deliveries.filter(~is_new))
    _register_load(store, deliveries.filter(is_new))
    orders_with_ids = join_lookup(
        store.read(STAMPED_ORDERS),
        store.read(ORDER_REGISTER).drop("targetOrderId"),
        ORDER_KEY,
    )
    return orders_with_ids.select(
        "delivery_id", *ORDER_KEY, "order_serial", "targetOrderId", "orderGrandTotal"
    )


def order_amendments(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the items added, removed or changed by each order version, so only the changes need to be booked."""
    return order_history.compute_amendments(
        read_accepted_orders(spark, data_dir, market)
    )


def order_reject_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair decimal commas in quarantined orders, store those that now pass validation, and return each outcome.

    Uses the quarantine table written by `order_ingest`, falling back to the source directory's rejected deliveries.
    Recovered orders are stored and removed from quarantine in the same commit.
    """
    store = open_store(spark, data_dir, out_dir)
    if not store.holds(ORDER_QUARANTINE):
        validated_df = orders.validate_deliveries(
            read_table(spark, data_dir, "shop_orders")
        )
        store.publish({ORDER_QUARANTINE: validated_df.filter(~orders.is_accepted())})
    quarantined_df = store.read(ORDER_QUARANTINE).withColumnRenamed(
        "reject_reason", "first_reason"
    )
    replayed_df = materialize(
        orders.to_canonical_or_rejected(
            orders.repair_and_validate_deliveries(quarantined_df)
        ),
        "replayed-orders",
    )
    recovered_df = replayed_df.filter(orders.is_accepted())
    still_rejected_df = replayed_df.filter(~orders.is_accepted())
    store.publish(
        {RECOVERED_ORDERS: recovered_df.distinct(), ORDER_QUARANTINE: still_rejected_df}
    )
    return replayed_df.select(
        "delivery_id",
        "first_reason",
        col("reject_reason").alias("final_reason"),
        "targetOrderId",
        "orderSubtotalAmount",
        "orderGrandTotal",
    )


def order_canonical(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    target_id: str | None = None,
) -> DataFrame:
    """Return one complete, nested canonical order per accepted delivery."""
    return orders.canonical_orders(
        read_accepted_orders(spark, data_dir, market),
        target_id=parse_optional_expression(target_id),
    )


def order_export(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    export_dir: str | None = None,
    target_id: str | None = None,
) -> DataFrame:
    """Write the canonical orders as JSON documents to a new directory, and read them back."""
    export_dir = export_dir or new_scratch_path(spark, "order-documents")
    write_order_documents(
        order_canonical(spark, data_dir, market, target_id), export_dir
    )
    return read_order_documents(spark, export_dir)


def order_headers(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the canonical order headers as a flat table."""
    return orders.header_table(read_accepted_orders(spark, data_dir, market))


def order_lines(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the canonical order lines, with discounted prices, as a flat table."""
    return orders.line_table(read_accepted_orders(spark, data_dir, market))


def order_charges(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the canonical orders' numbered shipping charges as a flat table."""
    return orders.charge_table(read_accepted_orders(spark, data_dir, market))


def order_taxes(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return the numbered tax lines of all order lines and charges as a flat table."""
    return orders.tax_table(read_accepted_orders(spark, data_dir, market))


def order_channel_properties(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Return each order's shipping priority and discount codes as numbered, tagged properties."""
    return orders.property_table(read_accepted_orders(spark, data_dir, market))
