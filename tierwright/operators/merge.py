"""Key-based deduplication, upserts and change detection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, isnull, struct, xxhash64

from tierwright.operators.ranking import top_per_group
from tierwright.operators.skew import fits_broadcast, prevent_large_broadcast
from tierwright.scratch import materialize

# If the changes have more distinct values than this in the pruning column, join against the whole table.
MAX_LISTED_SECTIONS = 200


class RepeatedKeyError(ValueError):
    """Raised when a key that must be unique occurs in more than one row."""


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `version_cols`."""
    return top_per_group(df, key_cols, [desc(name) for name in version_cols], 1).drop(
        "place"
    )


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row for each key, unless the stored row is at least as recent.

    Only the key and version columns of `stored` are read. A stored row without a version is always treated as older.
    """
    stored_versions = stored.filter(isnotnull(version_cols[0])).select(
        *key_cols, struct(*version_cols).alias("stored_version")
    )
    return (
        latest_per_key(incoming, key_cols, version_cols)
        .join(stored_versions, list(key_cols), "left")
        .filter(
            isnull("stored_version") | (struct(*version_cols) > col("stored_version"))
        )
        .drop("stored_version")
    )


def exclude_changed_keys(
    stored: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    pruning_col: str | None = None,
) -> DataFrame:
    """Return the stored rows whose key does not appear in `changes`.

    `pruning_col` is a key column, such as the campaign, with few distinct values in `changes`. If the join needs a
    shuffle, stored rows with other values bypass it, at the cost of a second, filtered scan.
    """
    changed_keys = changes.select(*key_cols)
    hinted_keys = prevent_large_broadcast(changed_keys)

    def anti_join_changes(df: DataFrame) -> DataFrame:
        return df.join(hinted_keys, list(key_cols), "left_anti").select(*stored.columns)

    if pruning_col is None or (
        hinted_keys is changed_keys and fits_broadcast(changed_keys)
    ):
        return anti_join_changes(stored)
    affected_values = (
        changed_keys.select(pruning_col)
        .filter(isnotnull(pruning_col))
        .distinct()
        .take(MAX_LISTED_SECTIONS + 1)
    )
    if len(affected_values) > MAX_LISTED_SECTIONS:
        return anti_join_changes(stored)
    is_affected = col(pruning_col).isin(sorted(value for (value,) in affected_values))
    return stored.filter(~is_affected | isnull(pruning_col)).unionByName(
        anti_join_changes(stored.filter(is_affected))
    )


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    pruning_col: str | None = None,
) -> DataFrame:
    """Upsert `changes` into `stored` by key. Matching rows are fully overwritten, including with nulls."""
    return exclude_changed_keys(stored, changes, key_cols, pruning_col).unionByName(
        changes
    )


def filter_new_or_changed(
    after: DataFrame, before: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `after` that have no matching key in `before` or differ from their match in any column."""
    join_conditions = [
        expr(f"after.{name} {'=' if name in key_cols else '<=>'} before.{name}")
        for name in after.columns
    ]
    return after.alias("after").join(
        before.alias("before"), join_conditions, "left_anti"
    )


def require_unique_key(df: DataFrame, key_cols: Sequence[str], label: str) -> None:
    """Raise `RepeatedKeyError` with an example key if any key is duplicated.

    The first pass shuffles only key hashes. Full keys are compared only for duplicate hashes.
    """
    hashed = df.select(*key_cols, xxhash64(*key_cols).alias("key_hash"))
    duplicate_hashes = hashed.groupBy("key_hash").count().filter("count > 1")
    if duplicate_hashes.isEmpty():
        return
    key_counts = (
        hashed.join(
            materialize(duplicate_hashes, "repeated-hashes"), "key_hash", "left_semi"
        )
        .groupBy(*key_cols)
        .count()
    )
    if duplicate_key := key_counts.filter("count > 1").select(*key_cols).first():
        raise RepeatedKeyError(
            f"{label}: more than one row for {duplicate_key.asDict()}"
        )
