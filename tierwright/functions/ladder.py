"""Column expressions for a tier ladder, an array of ``struct<tier, threshold>`` entries (rungs).

Thresholds do not necessarily increase with the tier, so every function scans the whole array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, expr, transform, when

from tierwright.functions.columns import ColumnOrName, as_column
from tierwright.functions.money import to_money

ENTRY_TIER = 1


def assign_tier(amount: ColumnOrName, rungs: ColumnOrName = "rungs") -> Column:
    """Return the highest tier whose threshold the amount meets. Negative amounts count as 0; null yields null."""
    amount = as_column(amount)
    sales = when(amount < 0, 0).otherwise(amount)
    return array_max(
        transform(rungs, lambda rung: when(rung["threshold"] <= sales, rung["tier"]))
    )


def next_threshold(amount: ColumnOrName, rungs: ColumnOrName = "rungs") -> Column:
    """Return the smallest positive threshold greater than the amount."""
    thresholds = as_column(rungs)["threshold"]
    return array_min(
        F.filter(
            thresholds,
            lambda threshold: (threshold > as_column(amount)) & (threshold > 0),
        )
    )


def gap_to_next_tier(amount: ColumnOrName, rungs: ColumnOrName = "rungs") -> Column:
    """Return the sales needed to reach `next_threshold`, or null at the top tier. Negative amounts widen the gap."""
    return to_money(next_threshold(amount, rungs) - as_column(amount))


def min_threshold_for_tier(tier: ColumnOrName, rungs: ColumnOrName = "rungs") -> Column:
    """Return the smallest threshold that qualifies for the given tier or higher."""
    tier = as_column(tier)
    return array_min(
        transform(rungs, lambda rung: when(rung["tier"] >= tier, rung["threshold"]))
    )


def scale_thresholds(percent: ColumnOrName, rungs: ColumnOrName = "rungs") -> Column:
    """Scale every threshold in the ladder to an integer percentage of its value, without rounding."""
    factor = as_column(percent) * expr("0.01BD")
    return transform(
        rungs, lambda rung: rung.withField("threshold", rung["threshold"] * factor)
    )
