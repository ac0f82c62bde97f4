"""Process the stream of web shop deliveries: map orders, aggregate volume and match payments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    shiftright,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tierwright.domain import ORDER_KEY
from tierwright.functions import order_map
from tierwright.functions.columns import ColumnOrName
from tierwright.functions.order_map import DEFAULTS, OrderDefaults
from tierwright.functions.times import hour_start, timestamp_ntz_literal
from tierwright.operators import orders
from tierwright.operators.merge import upsert
from tierwright.operators.skew import join_lookup
from tierwright.schemas import STRING, build_struct
from tierwright.scratch import materialize
from tierwright.sources.documents import ORDER_DOCUMENT
from tierwright.sources.outputs import (
    HOURLY_VOLUME,
    ORDER_PAYMENTS,
    ORDER_QUARANTINE,
    PAYMENT_TIMES,
    VOLUME_SLICES,
)
from tierwright.sources.store import Store, Table, StagedWrite
from tierwright.streaming.runner import publish_batches, start

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
PAYMENT_TERM = timedelta(days=1)

# The shop's `financial_status` values for unpaid and paid orders.
UNPAID_STATUSES = ["pending", "authorized"]
PAID_STATUS = "paid"

# 1,024 delivery IDs per range.
_ID_RANGE_BITS = 10
_DOCUMENTS = "order_documents"
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def map_orders(
    deliveries: DataFrame,
    store: Store,
    defaults: OrderDefaults = DEFAULTS,
    target_id: ColumnOrName | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write each input row as JSON: the same document as the batch export, or a rejected record with reason and payload.

    Each row is written exactly once, even across restarts. Redeliveries from the shop are not deduplicated, though:
    each is a new input row and is written again with the same `delivery_id`.
    """
    is_rejected = ~orders.is_accepted()
    mapped_df = orders.to_canonical_or_rejected(
        orders.validate_deliveries(deliveries), defaults, target_id
    )
    # The JSON writer omits null fields, so accepted and rejected files each contain only their own columns.
    reject_only_cols = [
        name
        for name in ORDER_QUARANTINE.schema.names
        if name not in ORDER_DOCUMENT.names
    ]
    mapped_df = mapped_df.withColumns(
        {name: when(is_rejected, col(name)) for name in reject_only_cols}
    )
    mapped_df = mapped_df.withColumn(
        "verdict", when(is_rejected, "rejected").otherwise("accepted")
    )
    writer = mapped_df.writeStream.format("json").partitionBy("verdict")
    return start(
        writer.options(path=f"{store.root}/{_DOCUMENTS}", **_TIMESTAMP_FORMAT_OPTIONS),
        store,
        _DOCUMENTS,
        every,
    )


def read_mapped_orders(store: Store, rejected: bool = False) -> DataFrame:
    """Read the canonical orders, or the rejected records, from all micro-batches committed by `map_orders`."""
    status, schema = (
        ("rejected", ORDER_QUARANTINE.schema)
        if rejected
        else ("accepted", ORDER_DOCUMENT)
    )
    reader = store.spark.read.options(**_TIMESTAMP_FORMAT_OPTIONS).schema(
        build_struct(schema, verdict=STRING)
    )
    return (
        reader.json(f"{store.root}/{_DOCUMENTS}")
        .filter(col("verdict") == status)
        .drop("verdict")
    )


def track_volume(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_VOLUME`: counts of deliveries, rejects, rush orders and late arrivals per market and hour.

    A redelivery can arrive arbitrarily late, so the state retains every delivery ID, in one set per hour and ID
    range. This deduplicates before the shuffle, bounds each set by the range size, and spreads a busy hour
    across many tasks. Hourly totals are the sum of the partial counts in `VOLUME_SLICES`.
    """
    count_conditions = {
        "delivery_count": lit(True),
        "reject_count": ~orders.is_accepted(),
        "high_priority_count": orders.is_accepted() & order_map.is_rush(),
        "late_count": col("received_at") - col("sent_at") > lit(LATE_ARRIVAL_THRESHOLD),
    }
    id_range = shiftright("delivery_id", _ID_RANGE_BITS)
    grouping_cols = {"hour_start": hour_start("sent_at"), "id_range": id_range}
    partial_counts_df = (
        orders.project(
            orders.validate_deliveries(deliveries),
            grouping_cols | count_conditions,
            "market_code",
        )
        .groupBy(*VOLUME_SLICES.key)
        .agg(
            *(
                size(collect_set(when(col(name), col("delivery_id")))).alias(name)
                for name in count_conditions
            )
        )
    )

    def build_changes(batch_df: DataFrame) -> dict[Table, DataFrame | StagedWrite]:
        staged = store.write(VOLUME_SLICES, batch_df)
        hour_key = HOURLY_VOLUME.key
        updates_df = store.read_written(VOLUME_SLICES, staged)
        merged_df = upsert(
            store.read(VOLUME_SLICES).join(updates_df, hour_key, "left_semi"),
            updates_df,
            VOLUME_SLICES.key,
        )
        totals_df = merged_df.groupBy(*hour_key).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )
        return {VOLUME_SLICES: staged, HOURLY_VOLUME: totals_df}

    return publish_batches(
        partial_counts_df, store, HOURLY_VOLUME.name, build_changes, every
    )


def track_payments(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `ORDER_PAYMENTS`: each order's earliest unpaid timestamp and its first payment at or after that time.

    The state holds each order's `opened_at` and its first and last payment times, which resolves nearly every order
    without a table read. A late-arriving version can move `opened_at` between two payments, though, so all payment
    times are also appended to `PAYMENT_TIMES`. That table is queried only for such orders.
    """
    status = col("detail.financial_status")
    sent_at = col("sent_at")
    events_df = orders.accepted(deliveries).filter(
        status.isin(*UNPAID_STATUSES, PAID_STATUS)
    )
    timestamp_cols = {
        "unpaid": when(status != PAID_STATUS, sent_at),
        "paid": when(status == PAID_STATUS, sent_at),
    }
    # The row with a null `payment_at` is the order-level aggregate. Each payment also gets a row for `PAYMENT_TIMES`.
    payment_state_df = (
        orders.order_versions(events_df, timestamp_cols)
        .withColumn("payment_at", explode(array_distinct(array(lit(None), "paid"))))
        .groupBy(*ORDER_KEY, "payment_at")
        .agg(
            F.min("unpaid").alias("opened_at"),
            F.min("paid").alias("first_paid"),
            F.max("paid").alias("last_paid"),
        )
    )

    def build_changes(batch_df: DataFrame) -> dict[Table, DataFrame]:
        batch_df = materialize(batch_df, "payment-changes")
        payments = batch_df.filter("payment_at IS NOT NULL").select(
            *PAYMENT_TIMES.schema.names
        )
        opened_orders = batch_df.filter("payment_at IS NULL AND opened_at IS NOT NULL")
        return {
            PAYMENT_TIMES: payments,
            ORDER_PAYMENTS: _match_first_payments(
                opened_orders, store.read(PAYMENT_TIMES).union(payments)
            ),
        }

    return publish_batches(
        payment_state_df, store, ORDER_PAYMENTS.name, build_changes, every
    )


def _match_first_payments(opened_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's `opened_at` and `paid_at`, the time of its first payment at or after `opened_at`."""
    first_paid = col("first_paid")
    opened_at = col("opened_at")
    initial_matches_df = opened_orders.select(
        *ORDER_KEY,
        opened_at,
        when(first_paid >= opened_at, first_paid).alias("paid_at"),
    )
    unresolved_df = opened_orders.filter(
        (first_paid < opened_at) & (col("last_paid") >= opened_at)
    ).select(*ORDER_KEY, opened_at)
    if unresolved_df.isEmpty():
        return initial_matches_df
    eligible_payments_df = join_lookup(
        payments, materialize(unresolved_df, "orders-in-doubt"), ORDER_KEY
    ).filter("payment_at >= opened_at")
    candidates_df = initial_matches_df.union(
        eligible_payments_df.select(*ORDER_KEY, opened_at, "payment_at")
    )
    return candidates_df.groupBy(*ORDER_KEY, opened_at).agg(
        F.min("paid_at").alias("paid_at")
    )


def with_payment_outcome(payments: DataFrame, now: datetime) -> DataFrame:
    """Add `seconds_to_pay` and `outcome`, computed at read time because orders become overdue without any new event."""
    deadline = col("opened_at") + lit(PAYMENT_TERM)
    paid_at = col("paid_at")
    outcome = (
        when(paid_at <= deadline, "on_time")
        .when(paid_at > deadline, "late")
        .when(deadline < timestamp_ntz_literal(now), "overdue")
        .otherwise("waiting")
    )
    return payments.withColumns(
        {
            "seconds_to_pay": (paid_at - col("opened_at")).cast("bigint"),
            "outcome": outcome,
        }
    )
