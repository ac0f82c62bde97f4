"""Column expressions for account numbers, account statuses and invoices."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, date_sub, expr, lit, ltrim, nullif

from tierwright.functions.columns import ColumnOrName

# Source table codes for a non-removed account, an open org unit and a sales invoice.
NOT_REMOVED = 0
UNIT_OPEN = 0
SALE_INVOICE_TYPE = 1


def normalize_account_number(account_number: ColumnOrName) -> Column:
    """Trim leading spaces and convert empty strings to null, matching account numbers in the KPI tables."""
    return nullif(ltrim(account_number), lit(""))


def is_active() -> Column:
    return col("removalreason") == NOT_REMOVED


def is_open_unit() -> Column:
    return col("status") == UNIT_OPEN


def is_purchase() -> Column:
    """Return whether the invoice counts as purchase activity: a sale with a positive amount."""
    return (col("invoicetype") == SALE_INVOICE_TYPE) & (col("invoiceamount") > 0)


def inactivity_cutoff(as_of_date: date, limit_days: ColumnOrName) -> Column:
    """Return the cutoff timestamp for `as_of_date`. Accounts last invoiced at or before it are dormant."""
    midnight = date_sub(lit(as_of_date), limit_days).cast("timestamp_ntz")
    return midnight + expr("INTERVAL 1 SECOND")


def dormant_from(last_purchase: Column, limit_days: ColumnOrName) -> Column:
    """Return the first date whose `inactivity_cutoff` is at or after the last purchase."""
    # The latest date on which 00:00:01 is strictly before the purchase.
    last_active_date = (last_purchase - expr("INTERVAL '1.000001' SECOND")).cast("date")
    return date_add(date_add(last_active_date, 1), limit_days)
