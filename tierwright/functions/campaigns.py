"""Campaign arithmetic.

Tables store campaigns as ``YYYY-MM`` strings. `index` converts them to the sequential integers used by the
other functions, so offsets across year boundaries are simple addition. Invalid strings have a null index.
"""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, concat, floor, lit, lpad, pmod, substring, when

from tierwright.domain import CAMPAIGN_PATTERN
from tierwright.functions.columns import ColumnOrName, as_column

# Cycles 1 to 4 are the quarters; 5 to 16 are the newcomer cycles that start in January to December.
FIRST_NEWCOMER_CYCLE = 5

_LAST_INDEX = 9999 * 12 + 11


def is_valid(campaign: ColumnOrName) -> Column:
    return as_column(campaign).rlike(rf"\A{CAMPAIGN_PATTERN}\z")


def index_of_valid(campaign: ColumnOrName) -> Column:
    """Compute `index` without repeating the regex check, for rows already filtered on `is_valid`."""
    year = substring(campaign, 1, 4).try_cast("int")
    month = substring(campaign, 6, 2).try_cast("int")
    return year * 12 + month - 1


def index(campaign: ColumnOrName) -> Column:
    return when(is_valid(campaign), index_of_valid(campaign))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def _year(campaign_index: Column) -> Column:
    return when(
        campaign_index.between(0, _LAST_INDEX), _zero_pad(floor(campaign_index / 12), 4)
    )


def label(campaign_index: ColumnOrName) -> Column:
    """Format a campaign index as ``YYYY-MM``."""
    campaign_index = as_column(campaign_index)
    return concat(_year(campaign_index), lit("-"), _zero_pad(month(campaign_index), 2))


def quarter_label(campaign_index: ColumnOrName) -> Column:
    """Format a campaign index as a quarter label, such as ``2022-Q3``."""
    campaign_index = as_column(campaign_index)
    return concat(
        _year(campaign_index), lit("-Q"), quarter(campaign_index).cast("string")
    )


def shift(campaign: ColumnOrName, offset: Column | int) -> Column:
    """Shift a ``YYYY-MM`` label by `offset` campaigns."""
    return label(index(campaign) + offset)


def month(campaign_index: ColumnOrName) -> Column:
    return as_column(campaign_index) % 12 + 1


def quarter(campaign_index: ColumnOrName) -> Column:
    return ceil(month(campaign_index) / 3).cast("int")


def position(campaign_index: ColumnOrName) -> Column:
    """Return the campaign's position within its quarter, from 1 to 3."""
    return as_column(campaign_index) % 3 + 1


def quarter_end(campaign_index: ColumnOrName) -> Column:
    """Return the index of the last campaign in the same quarter."""
    return as_column(campaign_index) + 3 - position(campaign_index)


def newcomer_cycle(campaign_index: ColumnOrName) -> Column:
    """Return the cycle ID for an account that starts selling in this campaign."""
    return pmod(campaign_index, lit(12)) + FIRST_NEWCOMER_CYCLE
