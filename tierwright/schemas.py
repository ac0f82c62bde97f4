"""Schema definitions for the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
FRACTION = DecimalType(9, 6)


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of `bases`, followed by `fields`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


_ACCOUNT = build_struct(dataset=STRING, accountnumber=STRING)

ACCOUNTS = build_struct(
    _ACCOUNT,
    loatoassign=INT,
    removalreason=INT,
    reappcamp=STRING,
    grouplevel=INT,
    groupcode=STRING,
)
WORKLIST = build_struct(
    _ACCOUNT,
    loatoassign=INT,
    currcamp=STRING,
    lastcampend=STRING,
    purpose=STRING,
    reappcamp=STRING,
    lastinvoice=TIMESTAMP_NTZ,
    removalreason=INT,
)
INVOICES = build_struct(
    invoice_id=LONG,
    dataset=STRING,
    invoiceaccount=STRING,
    invoicedate=TIMESTAMP_NTZ,
    invoiceamount=AMOUNT,
    invoicetype=INT,
    purpose=STRING,
    awardsales=AMOUNT,
    postedat=TIMESTAMP_NTZ,
)
# Optional invoice journal columns: the month of `invoicedate` as YYYY-MM, and the date of `postedat`. They enable
# file skipping, which Spark cannot do on TIMESTAMP_NTZ columns.
JOURNAL_LAYOUT = build_struct(invoice_month=STRING, posted_day=DATE)
CAMPAIGN_SALES = build_struct(_ACCOUNT, campaign=STRING, awardsales=AMOUNT)
KPI_SNAPSHOT = build_struct(
    _ACCOUNT, kpi_cd=STRING, kpi_val_nr=AMOUNT, kpi_val_txt=STRING, campaign=STRING
)
KPI_HISTORY = build_struct(
    _ACCOUNT, kpi_cd=STRING, campaign=STRING, kpi_value=AMOUNT, kpi_log=STRING
)
KPI_EDITS = build_struct(
    edit_id=LONG,
    dataset=STRING,
    accountnumber=STRING,
    kpi_cd=STRING,
    campaign=STRING,
    kpi_val_nr=AMOUNT,
    kpi_val_txt=STRING,
    kpi_log=STRING,
    edited_at=TIMESTAMP_NTZ,
)
ORG_UNITS = build_struct(
    dataset=STRING,
    unitlevel=INT,
    levelcode=STRING,
    status=INT,
    mailplan=STRING,
    parentlevel=INT,
    parentcode=STRING,
)
TIER_LADDER = build_struct(
    dataset=STRING, cycle_id=INT, rep_segment=INT, sales_threshold=AMOUNT
)
CAMPAIGN_CALENDAR = build_struct(dataset=STRING, campnumber=STRING, enddate=DATE)
MARKET_PARAMS = build_struct(dataset=STRING, parmcode=STRING, pint=INT)
SHOP_ORDERS = build_struct(
    delivery_id=LONG,
    market_code=STRING,
    sent_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    payload=STRING,
)

SOURCE_TABLES = {
    "accounts": ACCOUNTS,
    "worklist": WORKLIST,
    "invoices": INVOICES,
    "campaign_sales": CAMPAIGN_SALES,
    "kpi_snapshot": KPI_SNAPSHOT,
    "kpi_history": KPI_HISTORY,
    "kpi_edits": KPI_EDITS,
    "org_units": ORG_UNITS,
    "tier_ladder": TIER_LADDER,
    "campaign_calendar": CAMPAIGN_CALENDAR,
    "market_params": MARKET_PARAMS,
    "shop_orders": SHOP_ORDERS,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
