"""Tests for source table reads, result publishing, extract files and the scratch directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    build_arrow_table,
    create_source_df,
    make_purchase_row,
    make_snapshot_rows,
    write_source_tables,
)
from tests.support import assert_same_rows, collect_by_account, stopped_at_publish
from tierwright import schemas
from tierwright.operators.journal import with_layout
from tierwright.schemas import SchemaError
from tierwright.scratch import get_scratch_dir
from tierwright.sources.extracts import read_extracts, write_extracts
from tierwright.sources.outputs import HISTORY, JOURNAL, JOURNAL_BY_MARKET, SNAPSHOT
from tierwright.sources.store import MAX_FOLDERS, Store, open_store
from tierwright.sources.tables import read_table


def tiers(spark, tier_by_account: dict):
    return create_source_df(
        spark,
        "kpi_snapshot",
        [
            row
            for n, tier in tier_by_account.items()
            for row in make_snapshot_rows(n, official_tier=tier)
        ],
    )


def read_snapshot_tiers(store: Store) -> dict:
    return collect_by_account(store.read(SNAPSHOT), "kpi_val_nr")


def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path):
    table = build_arrow_table(
        "market_params", [{"parmcode": "X", "pint": 1}]
    ).drop_columns("parmcode")
    pq.write_table(
        table.set_column(1, "pint", table["pint"].cast("string")),
        tmp_path / "market_params.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="parmcode should be string but is missing; pint should be int but is string",
    ):
        read_table(spark, str(tmp_path), "market_params")


def test_upserts_replace_whole_rows_and_earlier_versions_stay_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path), {SNAPSHOT: tiers(spark, {1: 1, 2: 1, 3: 1})})
    for updates in ({1: 2, 4: 2}, {1: None, 2: 3}, {2: 4, 5: 4}):
        store.publish({SNAPSHOT: tiers(spark, updates)})
    assert read_snapshot_tiers(Store(spark, str(tmp_path))) == {
        "1": None,
        "2": 4,
        "3": 1,
        "4": 2,
        "5": 4,
    }
    assert read_snapshot_tiers(Store(spark, str(tmp_path), version=1)) == {
        "1": 2,
        "2": 1,
        "3": 1,
        "4": 2,
    }
    tiers_before_compaction = read_snapshot_tiers(store)
    store.compact(SNAPSHOT)
    assert (
        collect_by_account(spark.read.parquet(*store.paths(SNAPSHOT)), "kpi_val_nr")
        == tiers_before_compaction
    )


def test_small_updates_are_compacted_without_rewriting_large_base_table(
    spark, tmp_path
):
    expected = {str(n): n for n in range(30_000)}
    store = Store(spark, str(tmp_path))
    store.publish({SNAPSHOT: tiers(spark, expected)})
    (base_path,) = store.paths(SNAPSHOT)
    for n in range(MAX_FOLDERS + 2):
        updates = {"0": -n, str(n + 1): None}
        invoices_df = create_source_df(
            spark, "invoices", [make_purchase_row(n, 1, "2022-01-01")]
        )
        store.publish(
            {SNAPSHOT: tiers(spark, updates), JOURNAL: with_layout(invoices_df)}
        )
        expected |= updates
    store = Store(spark, str(tmp_path))
    assert store.paths(SNAPSHOT)[0] == base_path
    assert max(len(store.paths(SNAPSHOT)), len(store.paths(JOURNAL))) <= MAX_FOLDERS
    assert read_snapshot_tiers(store) == expected
    assert_same_rows(
        store.read(JOURNAL).select("invoice_id"), [(n,) for n in range(MAX_FOLDERS + 2)]
    )


def test_interrupted_publish_leaves_tables_and_progress_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish({SNAPSHOT: tiers(spark, {1: 1})}, mark="old")
    with stopped_at_publish(1):
        invoices_df = create_source_df(
            spark, "invoices", [make_purchase_row(1, 1, "2022-01-01")]
        )
        store.publish(
            {SNAPSHOT: tiers(spark, {1: 2}), JOURNAL: with_layout(invoices_df)},
            mark="new",
        )
    reopened = Store(spark, str(tmp_path))
    assert (
        read_snapshot_tiers(reopened),
        reopened.read(JOURNAL).count(),
        reopened.progress,
    ) == ({"1": 1}, 0, {"mark": "old"})


def test_publish_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    first_writer.publish({SNAPSHOT: tiers(spark, {1: 1})})
    with pytest.raises(FileExistsError):
        stale_writer.publish({SNAPSHOT: tiers(spark, {1: 2})})
    assert read_snapshot_tiers(Store(spark, str(tmp_path))) == {"1": 1}


def test_partition_values_round_trip_exactly(spark, tmp_path):
    markets = ["M02", "m02", "M02 ", "", "007", "a/b=c", "\x02"]
    invoices_df = create_source_df(
        spark,
        "invoices",
        [make_purchase_row(1, 1, "2022-01-01", dataset=market) for market in markets],
    )
    store = Store(spark, str(tmp_path))
    store.publish({JOURNAL_BY_MARKET: invoices_df})
    assert_same_rows(store.read(JOURNAL_BY_MARKET), invoices_df)


def test_history_is_partitioned_by_market_and_sorted_by_campaign(
    spark, messy_dir, tmp_path
):
    Store(spark, str(tmp_path)).publish(
        {HISTORY: read_table(spark, messy_dir, "kpi_history")}
    )
    (file,) = tmp_path.glob("kpi_history/*/dataset=M02/*.parquet")
    campaigns = pq.ParquetFile(file).read()["campaign"].to_pylist()
    assert campaigns == sorted(campaigns) and len(set(campaigns)) > 1


def test_output_dir_inside_source_dir_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the input folder"):
        open_store(spark, str(tmp_path), f"file:{tmp_path}/results")


def test_output_dir_can_be_read_as_source_dir(spark, tmp_path):
    invoices = [make_purchase_row(1, 1, "2022-01-01")]
    data_dir = write_source_tables(
        tmp_path / "in",
        kpi_snapshot=make_snapshot_rows(1, official_tier=1),
        invoices=invoices,
    )
    out_dir = str(tmp_path / "out")
    open_store(spark, data_dir, out_dir).publish({SNAPSHOT: tiers(spark, {1: 2})})
    assert collect_by_account(
        read_table(spark, out_dir, "kpi_snapshot"), "kpi_val_nr"
    ) == {"1": 2}
    assert read_table(spark, out_dir, "invoices").count() == 1


def test_extracts_round_trip_all_values(spark, tmp_path):
    # Synthetic edge-case strings for CSV serialization.
    texts = [None, "", " ", " 7 ", "\\N", '""', 'a,"b"', "%0A", "#1", "dataset"]
    texts += [
        "x\r\ny",
        "\0",
        "\x02",
        "\t",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}é",
    ]
    rows = [
        make_purchase_row(n, 1, "2022-03-13 02:30:00.000001", "-9999999999999999.99")
        | dict.fromkeys(("dataset", "invoiceaccount", "purpose"), text)
        for n, text in enumerate(texts)
    ]
    invoices_df = create_source_df(
        spark,
        "invoices",
        [
            *rows,
            {"invoice_id": -1},
            make_purchase_row(-2, 1, "1899-12-31 23:59:59", "0.00"),
        ],
    )
    write_extracts(invoices_df, str(tmp_path / "extracts"))
    assert_same_rows(
        read_extracts(spark, str(tmp_path / "extracts"), schemas.INVOICES), invoices_df
    )


@pytest.mark.parametrize(
    "text", ["dataset,pint,parmcode\nM1,1,2\n", "dataset,parmcode,pint\nM1,X,ninety\n"]
)
def test_extract_read_fails_on_header_mismatch_or_malformed_row(spark, tmp_path, text):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_extracts(spark, str(tmp_path), schemas.MARKET_PARAMS).collect()


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_scratch_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_cluster_session({}))
