"""Apply a stream of manual KPI edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierwright.domain import SNAPSHOT_KEY
from tierwright.operators.edits import EDIT_VERSION, rejected_edits, usable_edits
from tierwright.operators.merge import filter_newer_than_stored
from tierwright.operators.skew import prefilter_by_keys
from tierwright.scratch import materialize
from tierwright.sources.outputs import APPLIED_EDITS, EDIT_QUARANTINE, SNAPSHOT
from tierwright.sources.store import Store, Table
from tierwright.streaming.runner import publish_batches


def apply_edits(
    edits: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert valid edits into the `SNAPSHOT` that all other jobs read, and route invalid ones to `EDIT_QUARANTINE`.

    `APPLIED_EDITS` records the latest edit for each KPI, which is the only state needed to discard stale edits
    that arrive out of order.
    """

    def build_changes(batch_df: DataFrame) -> dict[Table, DataFrame]:
        batch_df = materialize(batch_df, "edits")
        applied_df = prefilter_by_keys(
            store.read(APPLIED_EDITS), usable_edits(batch_df), SNAPSHOT_KEY
        )
        updates_df = materialize(
            filter_newer_than_stored(
                usable_edits(batch_df), applied_df, SNAPSHOT_KEY, EDIT_VERSION
            ),
            "winners",
        )
        return {
            SNAPSHOT: updates_df,
            APPLIED_EDITS: updates_df,
            EDIT_QUARANTINE: rejected_edits(batch_df),
        }

    return publish_batches(edits, store, APPLIED_EDITS.name, build_changes, every)


def read_edited_snapshot(store: Store) -> DataFrame:
    """Return the snapshot with the ID and timestamp of each KPI's latest edit, or nulls if it was never edited."""
    return store.read(SNAPSHOT).join(store.read(APPLIED_EDITS), SNAPSHOT_KEY, "left")
