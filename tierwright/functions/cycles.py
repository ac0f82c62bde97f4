"""Column expressions for an account's evaluation cycle and its start and end.

Newcomers are evaluated on their first three campaigns, then on calendar quarters. An account that stops
buying restarts as a newcomer. The expressions expect columns from the worklist or accounts table.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tierwright.functions import campaigns
from tierwright.functions.accounts import is_active
from tierwright.functions.columns import ColumnOrName, as_column, holds

CYCLE_LENGTH = 3


def _tenure() -> Column:
    return col("loatoassign")


def in_first_cycle() -> Column:
    return _tenure().between(0, CYCLE_LENGTH - 1)


def is_newcomer_cycle(cycle: ColumnOrName) -> Column:
    return as_column(cycle) >= campaigns.FIRST_NEWCOMER_CYCLE


def current_cycle(cutoff: ColumnOrName, has_recent_purchase: ColumnOrName) -> Column:
    """Return the cycle ID for the open campaign.

    An established account stays on quarterly cycles unless its `lastinvoice` is at or before `cutoff`.
    A removed account also needs a recent purchase in the invoice journal.
    """
    current_index = campaigns.index("currcamp")
    is_dormant = holds(col("lastinvoice") <= as_column(cutoff))
    is_established = ~is_dormant & (is_active() | as_column(has_recent_purchase))
    return (
        when(in_first_cycle(), campaigns.newcomer_cycle(current_index - _tenure()))
        .when(is_established, campaigns.quarter(current_index))
        .otherwise(campaigns.newcomer_cycle(current_index))
    )


def may_depend_on_recent_purchase() -> Column:
    """Return whether a recent purchase could affect the account's `current_cycle`."""
    return ~holds(in_first_cycle()) & ~holds(is_active())


def previous_cycle(cycle: ColumnOrName) -> Column:
    """Return the last completed cycle: the newcomer cycle until a later quarter ends, then the prior quarter."""
    cycle = as_column(cycle)
    appointment_index = campaigns.index("purpose")
    follows_newcomer_cycle = _tenure().between(
        CYCLE_LENGTH, 2 * CYCLE_LENGTH - campaigns.position(appointment_index)
    )
    previous_quarter = when(cycle == 1, 4).otherwise(cycle - 1)
    completed_cycle = when(
        follows_newcomer_cycle, campaigns.newcomer_cycle(appointment_index)
    ).otherwise(previous_quarter)
    return when(~holds(is_newcomer_cycle(cycle)), completed_cycle)


def is_cycle_restart(cycle: ColumnOrName) -> Column:
    """Return whether an account past its first cycle restarts as a newcomer in the open campaign."""
    return holds(is_newcomer_cycle(cycle)) & ~holds(in_first_cycle())


def closed_window_start() -> Column:
    """Return the earliest closed campaign of the current cycle, assuming no cycle restart.

    The result is null during the cycle's first campaign.
    """
    closed_in_quarter = (
        campaigns.position(campaigns.index("lastcampend")) % CYCLE_LENGTH
    )
    closed_in_cycle = when(in_first_cycle(), _tenure()).otherwise(closed_in_quarter)
    return when(closed_in_cycle == 1, col("lastcampend")).when(
        closed_in_cycle == 2, campaigns.shift("lastcampend", -1)
    )


def sales_window_start(cycle: ColumnOrName) -> Column:
    """Return the earliest closed campaign that counts toward the current cycle, or null if there is none."""
    return when(~is_cycle_restart(cycle), closed_window_start())


def remaining_campaigns(cycle: ColumnOrName) -> Column:
    """Return the number of campaigns left in the current cycle, excluding the open campaign."""
    position_in_cycle = (
        when(in_first_cycle(), _tenure() + 1)
        .when(is_newcomer_cycle(cycle), 1)
        .otherwise(campaigns.position(campaigns.index("currcamp")))
    )
    return coalesce(CYCLE_LENGTH - position_in_cycle, lit(0))


def is_review_due(at_quarter_end: bool) -> Column:
    """Return whether a review is due: when the newcomer cycle completes, then at every quarter end."""
    return _tenure() >= CYCLE_LENGTH if at_quarter_end else _tenure() == CYCLE_LENGTH
