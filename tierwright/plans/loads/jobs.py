"""Jobs that load invoices and manual KPI edits. Loads are idempotent: reruns never drop or duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tierwright import schemas
from tierwright.defaults import MARKET
from tierwright.domain import REVIEW_KPIS
from tierwright.operators import edits as manual
from tierwright.operators.journal import with_layout, with_reject_reason
from tierwright.operators.merge import union_all
from tierwright.operators.skew import rebalance
from tierwright.operators.snapshot import filter_kpis
from tierwright.scratch import new_scratch_path
from tierwright.sources import outputs
from tierwright.sources.extracts import read_extracts, write_extracts
from tierwright.sources.outputs import EDIT_QUARANTINE, HISTORY, SNAPSHOT
from tierwright.sources.store import Store, filter_by_market, open_store
from tierwright.sources.tables import read_table, read_tables


def kpi_snapshot_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the latest edit of each KPI to the snapshot, quarantine invalid edits, and return the snapshot."""
    snapshot, edits = read_tables(spark, data_dir, "kpi_snapshot", "kpi_edits")
    store = open_store(spark, data_dir, out_dir, {SNAPSHOT: snapshot})
    store.publish(
        {
            SNAPSHOT: manual.snapshot_changes(edits),
            EDIT_QUARANTINE: manual.rejected_edits(edits),
        }
    )
    return store.read(SNAPSHOT)


def kpi_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge review KPI edits into past campaigns, quarantine invalid edits, and return the history."""
    history, edits = read_tables(spark, data_dir, "kpi_history", "kpi_edits")
    edits = filter_kpis(edits, *REVIEW_KPIS)
    store = open_store(spark, data_dir, out_dir, {HISTORY: history})
    store.publish(
        {
            HISTORY: manual.history_changes(edits),
            EDIT_QUARANTINE: manual.rejected_edits(edits),
        }
    )
    return store.read(HISTORY)


def invoice_journal_load(
    spark: SparkSession,
    data_dir: str,
    extract_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load CSV extracts into the journal and quarantine tables, and return their union with `reject_reason`.

    Only invoices not already in either table are appended. If `extract_dir` is omitted, the source directory's
    invoices are extracted first. Both tables are partitioned by date, and jobs that read the output directory use
    their union as the invoices table.
    """
    store = open_store(spark, data_dir, out_dir)
    if extract_dir is None:
        extract_dir = new_scratch_path(spark, "invoice-extracts")
        write_extracts(
            read_table(spark, data_dir, "invoices").select(*schemas.INVOICES.names),
            extract_dir,
        )
    invoices = read_extracts(spark, extract_dir, schemas.INVOICES).distinct()
    if store.holds(outputs.JOURNAL):
        invoices = invoices.join(
            _read_loaded_invoices(store), "invoice_id", "left_anti"
        )
    partition_cols = outputs.JOURNAL.partition_by
    validated_df = rebalance(with_layout(with_reject_reason(invoices)), *partition_cols)
    accepted, rejected = store.write_apart(
        validated_df, isnotnull("reject_reason"), *partition_cols
    )
    store.publish({outputs.JOURNAL: accepted, outputs.INVOICE_QUARANTINE: rejected})
    return _read_loaded_invoices(store)


def _read_loaded_invoices(store: Store) -> DataFrame:
    all_invoices = union_all(
        [store.read(outputs.JOURNAL), store.read(outputs.INVOICE_QUARANTINE)]
    )
    return all_invoices.drop(*schemas.JOURNAL_LAYOUT.names)


def market_scan(
    spark: SparkSession, data_dir: str, market: str = MARKET, out_dir: str | None = None
) -> DataFrame:
    """Write the invoices partitioned by market, and read one market back using partition pruning."""
    store = open_store(spark, data_dir, out_dir)
    store.publish({outputs.JOURNAL_BY_MARKET: read_table(spark, data_dir, "invoices")})
    return filter_by_market(store.read(outputs.JOURNAL_BY_MARKET), market)
