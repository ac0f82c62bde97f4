"""Column expressions for exact monetary amounts and the audit notes that record them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    regexp_replace,
    substr,
    when,
)

from tierwright.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
RATE = "decimal(9,6)"

# An audit note is this prefix followed by the award sales amount that the review was based on.
NOTE_PREFIX = "AWS: "
_VALID_NOTE_PATTERN = (
    rf"\A{NOTE_PREFIX}-?(?=\.?[0-9])[0-9]{{0,16}}(?:\.[0-9]{{1,2}})?\z"
)


def to_money(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY)


def coalesce_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0))


def total(amount: ColumnOrName) -> Column:
    """Return the aggregate sum cast to MONEY, or 0 if there are no non-null values."""
    return to_money(coalesce_zero(F.sum(amount)))


def sum_amounts(amounts: ColumnOrName) -> Column:
    """Sum an array of amounts, treating null elements and a null array as 0."""
    return coalesce_zero(
        aggregate(
            amounts,
            to_money(lit(0)),
            lambda acc, amount: to_money(acc + coalesce_zero(amount)),
        )
    )


def format_audit_note(amount: ColumnOrName) -> Column:
    """Format an amount as an audit note, using its shortest form: 300, 300.5, .5, -.5, or 0 for null."""
    amount_str = to_money(coalesce_zero(amount)).cast("string")
    # Strip trailing fractional zeros (and the decimal point if no fraction remains), then the leading zero.
    trimmed = regexp_replace(
        regexp_replace(amount_str, r"\.00$|0$", ""), r"^(-?)0\.", "$1."
    )
    return concat(lit(NOTE_PREFIX), trimmed)


def noted_amount(note: ColumnOrName) -> Column:
    """Parse the amount from an audit note. Return null if the note does not match the expected format."""
    amount_str = substr(note, lit(len(NOTE_PREFIX) + 1))
    return when(as_column(note).rlike(_VALID_NOTE_PATTERN), amount_str.try_cast(MONEY))
