"""Streaming jobs that process all available input, stop, and return their output table.

Files are read from `arrivals_dir`; if it is not set, the source table is replayed in several micro-batches.
When rerun with the same `out_dir`, a job resumes from its checkpoint. To run a stream continuously, call the
functions in `tierwright.streaming` with a trigger interval.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tierwright.defaults import RUN_DATE
from tierwright.functions.columns import parse_optional_expression
from tierwright.sources import outputs
from tierwright.sources.arrivals import read_file_stream, replay_table
from tierwright.sources.store import Store, open_store
from tierwright.sources.tables import read_table, read_tables
from tierwright.streaming import edits, invoices, orders

REPLAY_BATCHES = 3


def _read_source_stream(
    store: Store, data_dir: str, table_name: str, arrivals_dir: str | None
) -> DataFrame:
    if arrivals_dir is None:
        return replay_table(store, data_dir, table_name, REPLAY_BATCHES)
    return read_file_stream(store.spark, arrivals_dir, table_name)


def live_tier_stream(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each worklist account's cycle sales, tier and gap from the invoice stream."""
    tables = read_tables(
        spark, data_dir, "worklist", "kpi_snapshot", "campaign_sales", "tier_ladder"
    )
    store = open_store(spark, data_dir, out_dir)
    invoices.track_tiers(
        _read_source_stream(store, data_dir, "invoices", arrivals_dir), *tables, store
    ).awaitTermination()
    return store.read(outputs.LIVE_TIERS)


def inactivity_stream(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    arrivals_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each account's latest purchase and dormancy date from the invoice stream."""
    market_params = read_table(spark, data_dir, "market_params")
    store = open_store(spark, data_dir, out_dir)
    source_stream = _read_source_stream(store, data_dir, "invoices", arrivals_dir)
    invoices.track_last_purchases(
        source_stream, market_params, store
    ).awaitTermination()
    return invoices.with_dormancy(store.read(outputs.LAST_PURCHASES), run_date)


def kpi_edit_stream(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply a stream of manual edits to the snapshot. An older edit never overwrites a newer one."""
    store = open_store(
        spark,
        data_dir,
        out_dir,
        {outputs.SNAPSHOT: read_table(spark, data_dir, "kpi_snapshot")},
    )
    edits.apply_edits(
        _read_source_stream(store, data_dir, "kpi_edits", arrivals_dir), store
    ).awaitTermination()
    return edits.read_edited_snapshot(store)


def order_stream(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str | None = None,
    out_dir: str | None = None,
    target_id: str | None = None,
) -> DataFrame:
    """Map incoming order messages to `order_export` documents. As in that job, redeliveries are not deduplicated."""
    store = open_store(spark, data_dir, out_dir)
    source_stream = _read_source_stream(store, data_dir, "shop_orders", arrivals_dir)
    orders.map_orders(
        source_stream, store, target_id=parse_optional_expression(target_id)
    ).awaitTermination()
    return orders.read_mapped_orders(store)


def order_volume_stream(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Count incoming order messages, rejects, rush orders and late arrivals per market and hour."""
    store = open_store(spark, data_dir, out_dir)
    orders.track_volume(
        _read_source_stream(store, data_dir, "shop_orders", arrivals_dir), store
    ).awaitTermination()
    return store.read(outputs.HOURLY_VOLUME)


def order_payment_stream(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    arrivals_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Match unpaid orders to their payments as order versions arrive, and flag those not paid within a day."""
    store = open_store(spark, data_dir, out_dir)
    orders.track_payments(
        _read_source_stream(store, data_dir, "shop_orders", arrivals_dir), store
    ).awaitTermination()
    return orders.with_payment_outcome(
        store.read(outputs.ORDER_PAYMENTS), datetime.combine(run_date, time.min)
    )
