"""Builders for small source tables used in tests. Omitted columns default to null, and the market defaults to M1."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tierwright import schemas
from tierwright.domain import Kpi

MARKET = "M1"
NO_CAMPAIGN = "\x02"

_PARSERS = {
    schemas.AMOUNT: lambda value: Decimal(str(value)),
    schemas.TIMESTAMP_NTZ: lambda value: datetime.fromisoformat(str(value)),
    schemas.DATE: lambda value: date.fromisoformat(str(value)),
}


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = schemas.SOURCE_TABLES[name]
    market_defaults = {
        column: MARKET
        for column in ("dataset", "market_code")
        if column in schema.names
    }

    def parse_value(column, value):
        parser = _PARSERS.get(schema[column].dataType)
        return parser(value) if parser and value is not None else value

    typed_rows = [
        {
            column: parse_value(column, value)
            for column, value in (market_defaults | row).items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_source_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(name, rows), schemas.SOURCE_TABLES[name]
    )


def write_parquet_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(name, rows), path)


def write_source_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for name in schemas.SOURCE_TABLES:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(data_dir)


def padded(number: str | int) -> str:
    return str(number).rjust(10)


def make_snapshot_rows(number: str | int, **kpi_values) -> list[dict]:
    """Build one snapshot row per KPI keyword, e.g. `official_tier=2`. None produces a row with a null value."""
    return [
        {
            "accountnumber": str(number),
            "kpi_cd": Kpi[name.upper()].value,
            "kpi_val_nr": value,
        }
        for name, value in kpi_values.items()
    ]


def make_tier_history_rows(
    number: str | int, tiers: dict[str, int | None]
) -> list[dict]:
    return [
        {
            "accountnumber": str(number),
            "kpi_cd": Kpi.OFFICIAL_TIER.value,
            "campaign": campaign,
            "kpi_value": tier,
        }
        for campaign, tier in tiers.items()
    ]


def ladder(*thresholds, cycles=range(1, 17)) -> list[dict]:
    return [
        {"cycle_id": cycle, "rep_segment": tier, "sales_threshold": threshold}
        for cycle in cycles
        for tier, threshold in enumerate(thresholds)
    ]


def booking(number: str | int, campaign: str, amount) -> dict:
    return {"accountnumber": padded(number), "campaign": campaign, "awardsales": amount}


def make_purchase_row(
    invoice_id: int, number: str | int, invoice_date, amount=10, **overrides
) -> dict:
    return {
        "invoice_id": invoice_id,
        "invoiceaccount": padded(number),
        "invoicedate": invoice_date,
        "invoiceamount": amount,
        "invoicetype": 1,
        "purpose": str(invoice_date)[:7],
        "awardsales": amount,
        "postedat": invoice_date,
    } | overrides


def price(amount) -> dict:
    return {"price_set": {"presentment_money": {"amount": amount}}}


def discount(amount) -> dict:
    return {"total_discount_set": {"shop_money": {"amount": amount}}}


def delivery(
    delivery_id: int, payload: dict | str | None, sent_at="2022-12-01", **overrides
) -> dict:
    """Build a delivery row. A dict payload is serialized as JSON under the `detail` key; other values are used as is."""
    raw_payload = (
        json.dumps({"detail": payload}) if isinstance(payload, dict) else payload
    )
    return {
        "delivery_id": delivery_id,
        "sent_at": sent_at,
        "received_at": sent_at,
        "payload": raw_payload,
    } | overrides
