"""Change detection that decides which recalculated values to store. Null handling varies by review rule."""

from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, equal_null, lit

from tierwright.functions.columns import ColumnOrName, as_column, holds


class NullChangePolicy(Enum):
    """How change detection treats a transition to or from null."""

    COUNTS = auto()
    IGNORED = auto()
    AS_MINUS_ONE = auto()


def changed(
    old: ColumnOrName,
    new: ColumnOrName,
    null_policy: NullChangePolicy = NullChangePolicy.COUNTS,
) -> Column:
    """Return whether `old` and `new` differ under `null_policy`. The result is never null."""
    if null_policy is NullChangePolicy.COUNTS:
        return ~equal_null(old, new)
    if null_policy is NullChangePolicy.IGNORED:
        return holds(as_column(old) != as_column(new))
    return coalesce(old, lit(-1)) != coalesce(new, lit(-1))
