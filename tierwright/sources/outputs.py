"""Output table definitions. Read a published table with ``Store(spark, out_dir).read(table)``."""

from pyspark.sql.types import BinaryType

from tierwright import schemas
from tierwright.domain import ACCOUNT_KEY, HISTORY_KEY, ORDER_KEY, SNAPSHOT_KEY
from tierwright.functions.order_documents import TYPED_DETAIL_SCHEMA
from tierwright.functions.order_map import CANONICAL_ORDER_SCHEMA
from tierwright.schemas import (
    AMOUNT,
    DATE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_struct,
)
from tierwright.sources.store import WriteMode, Table

_ACCOUNT = build_struct(dataset=STRING, accountnumber=STRING)
_JOURNAL_SCHEMA = build_struct(schemas.INVOICES, schemas.JOURNAL_LAYOUT)
_ORDER_KEY_SCHEMA = build_struct(marketCode=STRING, sourceOrderId=STRING)

SNAPSHOT = Table(
    "kpi_snapshot",
    schemas.KPI_SNAPSHOT,
    WriteMode.UPSERT,
    SNAPSHOT_KEY,
    partition_by=("dataset",),
)
HISTORY = Table(
    "kpi_history",
    schemas.KPI_HISTORY,
    WriteMode.UPSERT,
    HISTORY_KEY,
    partition_by=("dataset",),
    cluster_by=("campaign",),
)
# Table definitions used when a job publishes a new version of a source table.
PUBLISHED_SOURCES = {
    name: Table(name, schema) for name, schema in schemas.SOURCE_TABLES.items()
} | {
    table.name: table
    for table in (SNAPSHOT, HISTORY, Table("invoices", _JOURNAL_SCHEMA))
}
EDIT_QUARANTINE = Table(
    "edit_quarantine",
    build_struct(schemas.KPI_EDITS, reject_reason=STRING),
    WriteMode.UPSERT,
    ["edit_id"],
)
APPLIED_EDITS = Table(
    "applied_edits",
    build_struct(_ACCOUNT, kpi_cd=STRING, edit_id=LONG, edited_at=TIMESTAMP_NTZ),
    WriteMode.UPSERT,
    SNAPSHOT_KEY,
)
REPLAYED_HISTORY = Table(
    "replayed_history",
    build_struct(
        _ACCOUNT,
        campaign=STRING,
        tenure=INT,
        qualified_sales=AMOUNT,
        tier=INT,
        first_time=BOOLEAN,
        best_tier=INT,
    ),
    WriteMode.APPEND,
)

JOURNAL = Table(
    "invoice_journal",
    _JOURNAL_SCHEMA,
    WriteMode.APPEND,
    partition_by=("invoice_month",),
)
INVOICE_QUARANTINE = Table(
    "invoice_quarantine",
    build_struct(_JOURNAL_SCHEMA, reject_reason=STRING),
    WriteMode.APPEND,
    partition_by=JOURNAL.partition_by,
)
JOURNAL_BY_MARKET = Table(
    "journal_by_market", schemas.INVOICES, partition_by=("dataset",)
)
FINDINGS = Table(
    "integrity_findings",
    build_struct(
        dataset=STRING, check_name=STRING, source_table=STRING, source_row=STRING
    ),
)
BUYER_SKETCHES = Table(
    "buyer_sketches",
    build_struct(dataset=STRING, campaign=STRING, buyers=BinaryType()),
    WriteMode.UPSERT,
    ["dataset", "campaign"],
)

TYPED_ORDERS = Table(
    "typed_orders",
    build_struct(
        delivery_id=LONG,
        market_code=STRING,
        sent_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        detail=TYPED_DETAIL_SCHEMA,
    ),
)
ORDER_QUARANTINE = Table(
    "order_quarantine", build_struct(schemas.SHOP_ORDERS, reject_reason=STRING)
)
RECOVERED_ORDERS = Table(
    "recovered_orders",
    build_struct(
        build_struct(delivery_id=LONG, sent_at=TIMESTAMP_NTZ), CANONICAL_ORDER_SCHEMA
    ),
    WriteMode.UPSERT,
    ["delivery_id"],
)
CURRENT_ORDERS = Table(
    "current_orders",
    build_struct(
        build_struct(marketCode=STRING, delivery_id=LONG, sent_at=TIMESTAMP_NTZ),
        CANONICAL_ORDER_SCHEMA,
    ),
    WriteMode.UPSERT,
    ORDER_KEY,
)
ORDER_REGISTER = Table(
    "order_register",
    build_struct(_ORDER_KEY_SCHEMA, order_serial=LONG, targetOrderId=STRING),
    WriteMode.APPEND,
)
STAMPED_ORDERS = Table(
    "stamped_orders",
    build_struct(
        build_struct(delivery_id=LONG, marketCode=STRING), CANONICAL_ORDER_SCHEMA
    ),
    WriteMode.APPEND,
)

CLOSED_STANDING = Table(
    "closed_standing",
    build_struct(
        _ACCOUNT,
        ledger_number=STRING,
        currcamp=STRING,
        current_cycle=AMOUNT,
        closed_sales=AMOUNT,
    ),
)
LIVE_TIERS = Table(
    "live_tiers",
    build_struct(
        _ACCOUNT,
        campaign=STRING,
        open_invoices=LONG,
        achieved_sales=AMOUNT,
        achieved_tier=INT,
        next_tier_gap=AMOUNT,
    ),
    WriteMode.UPSERT,
    ACCOUNT_KEY,
)
LAST_PURCHASES = Table(
    "last_purchases",
    build_struct(_ACCOUNT, last_purchase=TIMESTAMP_NTZ, dormant_from=DATE),
    WriteMode.UPSERT,
    ACCOUNT_KEY,
)
_HOUR_KEY_SCHEMA = build_struct(market_code=STRING, hour_start=TIMESTAMP_NTZ)
_VOLUME_COLUMNS = [
    "delivery_count",
    "reject_count",
    "high_priority_count",
    "late_count",
]
HOURLY_VOLUME = Table(
    "hourly_order_volume",
    build_struct(_HOUR_KEY_SCHEMA, **dict.fromkeys(_VOLUME_COLUMNS, LONG)),
    WriteMode.UPSERT,
    _HOUR_KEY_SCHEMA.names,
)
VOLUME_SLICES = Table(
    "order_volume_slices",
    build_struct(
        _HOUR_KEY_SCHEMA, id_range=LONG, **dict.fromkeys(_VOLUME_COLUMNS, INT)
    ),
    WriteMode.UPSERT,
    [*_HOUR_KEY_SCHEMA.names, "id_range"],
)
PAYMENT_TIMES = Table(
    "payment_times",
    build_struct(_ORDER_KEY_SCHEMA, payment_at=TIMESTAMP_NTZ),
    WriteMode.APPEND,
)
ORDER_PAYMENTS = Table(
    "order_payments",
    build_struct(_ORDER_KEY_SCHEMA, opened_at=TIMESTAMP_NTZ, paid_at=TIMESTAMP_NTZ),
    WriteMode.UPSERT,
    ORDER_KEY,
)
