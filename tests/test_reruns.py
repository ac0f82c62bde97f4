"""Tests that write jobs are idempotent, resume after interruption, and can be scoped to one market."""

from datetime import datetime

import pytest

from tests.builders import (
    booking,
    ladder,
    padded,
    make_purchase_row,
    make_snapshot_rows,
    write_source_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_account,
    corrupt_files,
    run_sql,
    stopped_at_publish,
)
from tierwright.operators.merge import RepeatedKeyError
from tierwright.plans.live import jobs as live
from tierwright.plans.loads import jobs as loads
from tierwright.plans.orders import jobs as orders
from tierwright.plans.review import jobs as review
from tierwright.plans.statements import load_sql_statement
from tierwright.plans.upkeep import jobs as upkeep
from tierwright.sources.outputs import EDIT_QUARANTINE, SNAPSHOT
from tierwright.sources.store import Store
from tierwright.sources.tables import read_table


def test_single_market_refresh_clears_drift_and_preserves_other_markets(
    spark, messy_dir, tmp_path
):
    expected_sql = f"""
        FROM ({load_sql_statement("live_kpi_refresh")}) WHERE dataset = 'M02' UNION ALL FROM kpi_snapshot WHERE dataset <> 'M02'
    """
    for _ in range(2):
        refreshed_df = live.live_kpi_refresh(
            spark, messy_dir, market="M02", out_dir=str(tmp_path)
        )
        assert_matches_sql(refreshed_df, messy_dir, expected_sql)
    drifted_markets_df = (
        live.snapshot_drift(spark, str(tmp_path)).select("dataset").distinct()
    )
    assert_same_rows(drifted_markets_df, [("m02",), ("M02 ",), ("",), ("7",)])


def test_results_with_duplicate_keys_are_not_written(spark, tmp_path):
    worklist = [
        {"accountnumber": padded(1), "currcamp": campaign}
        for campaign in ("2022-12", "2023-01")
    ]
    data_dir = write_source_tables(tmp_path / "in", worklist=worklist)
    out_dir = tmp_path / "out"
    with pytest.raises(RepeatedKeyError, match="'accountnumber': '1'"):
        live.live_kpi_refresh(spark, data_dir, out_dir=str(out_dir))
    assert not out_dir.exists()


def test_campaign_end_rejects_duplicate_snapshot_keys_before_writing(spark, tmp_path):
    data_dir = write_source_tables(
        tmp_path / "in", kpi_snapshot=make_snapshot_rows(1, official_tier=2) * 2
    )
    out_dir = tmp_path / "out"
    with pytest.raises(RepeatedKeyError, match="kpi_snapshot"):
        review.campaign_end_run(spark, data_dir, out_dir=str(out_dir))
    assert not out_dir.exists()


def test_campaign_end_resumes_without_repeating_finished_stages(
    spark, messy_dir, tmp_path
):
    def run_campaign_end(*mailplans):
        return review.campaign_end_run(
            spark, messy_dir, mailplans=mailplans, out_dir=str(tmp_path)
        )

    for finished_stages in (["refresh"], ["refresh", "reset"]):
        with stopped_at_publish(2):
            run_campaign_end("A", "B")
        assert (
            Store(spark, str(tmp_path)).progress["finished_stages"] == finished_stages
        )
    run_campaign_end("B")
    run_campaign_end("A", "B")
    assert_matches_sql(
        run_campaign_end("A", "B"), messy_dir, load_sql_statement("campaign_end_run")
    )
    store = Store(spark, str(tmp_path))
    assert (store.version, store.progress["finished_stages"]) == (
        4,
        ["refresh", "reset", "close B", "close A"],
    )


def test_backfill_resumes_and_extends_with_any_stage_size(spark, messy_dir, tmp_path):
    out_dir = str(tmp_path)
    with stopped_at_publish(3):
        review.review_backfill(spark, messy_dir, campaigns_per_stage=1, out_dir=out_dir)
    assert Store(spark, out_dir).progress["replayed_through"] == "2021-04"
    review.review_backfill(
        spark,
        messy_dir,
        last_campaign="2021-10",
        campaigns_per_stage=4,
        out_dir=out_dir,
    )
    full_backfill_df = review.review_backfill(
        spark, messy_dir, campaigns_per_stage=99, out_dir=out_dir
    )
    assert_matches_sql(
        full_backfill_df, messy_dir, load_sql_statement("review_backfill")
    )
    with pytest.raises(ValueError, match="began with 2021-03"):
        review.review_backfill(
            spark, messy_dir, first_campaign="2021-01", out_dir=out_dir
        )


def test_refresh_watermark_advances_atomically_with_snapshot(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    journal = [
        make_purchase_row(1, 1, "2023-01-08", 100),
        make_purchase_row(2, 2, "2023-01-09", 300),
    ]

    def refresh(invoices):
        data_dir = write_source_tables(
            tmp_path / f"with-{len(invoices)}",
            worklist=[
                {"accountnumber": padded(n), "currcamp": "2023-01"} for n in (1, 2)
            ],
            kpi_snapshot=make_snapshot_rows(1, current_cycle=1)
            + make_snapshot_rows(2, current_cycle=1),
            tier_ladder=ladder(0, 250),
            invoices=invoices,
        )
        refreshed_df = live.incremental_sales_refresh(
            spark, data_dir, datetime(2023, 1, 8), out_dir
        )
        return collect_by_account(
            refreshed_df, "new_invoices", "achieved_sales", "achieved_tier"
        )

    with stopped_at_publish(1):
        refresh(journal)
    assert refresh(journal) == {"2": (1, 300, 2)}
    assert refresh(journal) == {}
    assert Store(spark, out_dir).version == 1
    late_invoice = make_purchase_row(
        3, 1, "2023-01-02", 200, postedat="2023-01-09 00:00:00.000001"
    )
    assert refresh([*journal, late_invoice]) == {"1": (1, 300, 2)}
    store = Store(spark, out_dir)
    assert store.progress["posted_through"] == late_invoice["postedat"]
    assert collect_by_account(
        store.read(SNAPSHOT).filter("kpi_cd = 'ACHVD_SLS_AMT'"), "kpi_val_nr"
    ) == {"1": 300, "2": 300}


@pytest.mark.parametrize(
    "load",
    [loads.kpi_snapshot_upsert, loads.kpi_history_merge, loads.invoice_journal_load],
)
def test_load_is_restartable_and_idempotent(spark, messy_dir, tmp_path, load):
    with stopped_at_publish(1):
        load(spark, messy_dir, out_dir=str(tmp_path))
    load(spark, messy_dir, out_dir=str(tmp_path))
    assert_matches_sql(
        load(spark, messy_dir, out_dir=str(tmp_path)),
        messy_dir,
        load_sql_statement(load.__name__),
    )


def test_invalid_edits_are_quarantined_once_with_reason(spark, messy_dir, tmp_path):
    for load in (loads.kpi_snapshot_upsert, loads.kpi_history_merge):
        load(spark, messy_dir, str(tmp_path))
    expected_sql = f"""
        SELECT DISTINCT *, if(coalesce(ltrim(accountnumber, ' '), '') = '', 'no_account',
                              if(kpi_cd IS NULL, 'no_code', 'bad_campaign'))
        FROM kpi_edits ANTI JOIN ({load_sql_statement("usable_edits")}) USING (edit_id)
    """
    assert_same_rows(
        Store(spark, str(tmp_path)).read(EDIT_QUARANTINE),
        run_sql(messy_dir, expected_sql).rows,
    )


def test_interrupted_market_resumes_independently_and_daily_run_is_idempotent(
    spark, messy_dir, tmp_path
):
    out_dir = str(tmp_path)
    with stopped_at_publish(2):
        review.campaign_end_run(spark, messy_dir, out_dir=out_dir, market="M02")
    live.incremental_sales_refresh(spark, messy_dir, out_dir=out_dir, market="7")
    progress = Store(spark, out_dir).progress
    assert [key for key in progress if key.startswith("posted_through")] == [
        "posted_through of 7"
    ]
    assert progress["finished_stages of M02"] == ["refresh"]
    with pytest.raises(ValueError, match="market by market"):
        review.campaign_end_run(spark, messy_dir, out_dir=out_dir)
    review.market_by_market_run(spark, messy_dir, out_dir=out_dir)
    version = Store(spark, out_dir).version
    rerun_df = review.market_by_market_run(spark, messy_dir, out_dir=out_dir)
    assert_matches_sql(rerun_df, messy_dir, load_sql_statement("market_by_market_run"))
    assert Store(spark, out_dir).version == version


def test_daily_run_uses_per_market_watermarks_and_matches_separate_runs(
    spark, tmp_path
):
    watermarks = {
        "M1": datetime(2023, 1, 10),
        "": datetime(2023, 1, 8),
        "m1": datetime(2023, 1, 12),
    }

    def replicate_per_market(*rows: dict) -> list[dict]:
        return [row | {"dataset": market} for market in watermarks for row in rows]

    worklist_fields = {
        "loatoassign": 9,
        "currcamp": "2023-02",
        "lastcampend": "2023-01",
    }
    duplicate_invoice = make_purchase_row(2, 2, "2023-01-11", 7, purpose="2023-02")
    data_dir = write_source_tables(
        tmp_path / "in",
        worklist=replicate_per_market(
            *({"accountnumber": padded(n)} | worklist_fields for n in (1, 2, 2)),
            {"accountnumber": "3"},
        ),
        kpi_snapshot=replicate_per_market(
            *make_snapshot_rows(1, current_cycle=1),
            *make_snapshot_rows(2, current_cycle=6),
        ),
        campaign_sales=replicate_per_market(
            booking(1, "2023-01", 100), booking(2, "2023-01", 100), booking(2, "", None)
        ),
        invoices=replicate_per_market(
            make_purchase_row(1, 1, "2023-01-10", None),
            duplicate_invoice,
            duplicate_invoice,
            make_purchase_row(3, 3, "2023-01-09", invoiceaccount="3", purpose=None),
            make_purchase_row(4, 4, "2023-01-12", invoiceaccount=None),
        ),
    )
    combined_output = str(tmp_path / "together")
    separate_output = str(tmp_path / "apart")
    for out_dir in (combined_output, separate_output):
        Store(spark, out_dir).publish(
            {},
            **{
                f"posted_through of {name}": str(watermark)
                for name, watermark in watermarks.items()
            },
        )
    changes_df = review.market_by_market_run(
        spark, data_dir, closing_markets=[], out_dir=combined_output
    )
    for market in sorted(watermarks):
        live.incremental_sales_refresh(
            spark, data_dir, out_dir=separate_output, market=market
        )
    achieved_sales_df = changes_df.filter("kpi_cd = 'ACHVD_SLS_AMT'").select(
        "dataset", "accountnumber", "kpi_value"
    )
    assert_same_rows(
        achieved_sales_df,
        [("", "1", 100), ("", "2", 14), ("", "3", 0), ("M1", "2", 14)],
    )
    combined_output = Store(spark, combined_output)
    separate_output = Store(spark, separate_output)
    assert (combined_output.version, combined_output.progress) == (
        separate_output.version,
        separate_output.progress,
    )
    assert_same_rows(combined_output.read(SNAPSHOT), separate_output.read(SNAPSHOT))


def test_single_market_run_prunes_other_market_partitions(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tierwright.sources.store.MAX_FOLDERS", 2)
    for _ in range(2):
        review.reappointment_review(spark, messy_dir, market="7", out_dir=str(tmp_path))
    corrupt_files(
        [
            file
            for file in tmp_path.rglob("*.parquet")
            if "dataset=M02" not in file.parts
        ]
    )
    changes_df = review.campaign_end_run(
        spark, messy_dir, out_dir=str(tmp_path), market="M02"
    )
    assert_matches_sql(
        changes_df,
        messy_dir,
        f"FROM ({load_sql_statement('campaign_end_run')}) WHERE dataset = 'M02'",
    )


def test_rollover_applies_once_across_interrupted_per_market_and_repeated_runs(
    spark, messy_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    with stopped_at_publish(1):
        upkeep.campaign_rollover(spark, messy_dir, out_dir=out_dir)
    for market in ("M02", "M02", None, "7"):
        upkeep.campaign_rollover(spark, messy_dir, market=market, out_dir=out_dir)
    assert Store(spark, out_dir).version == 2
    assert_matches_sql(
        upkeep.campaign_rollover(spark, out_dir),
        messy_dir,
        load_sql_statement("campaign_rollover"),
    )


def test_erasure_is_restartable_and_idempotent_and_keeps_accounts_active_at_cutoff(
    spark, tmp_path
):
    removal_reasons = {1: 5, 2: 5, 3: 5, 4: 0, 5: None}
    data_dir = write_source_tables(
        tmp_path / "in",
        accounts=[
            {"accountnumber": padded(n), "removalreason": reason}
            for n, reason in removal_reasons.items()
        ],
        kpi_snapshot=make_snapshot_rows(1, official_tier=2)
        + make_snapshot_rows(2, official_tier=2),
        campaign_sales=[booking(1, "2021-01", 7) | {"accountnumber": "1"}],
        invoices=[
            make_purchase_row(1, 1, "2022-01-14 23:59:59"),
            make_purchase_row(2, 2, "2022-01-15", invoicetype=3, invoiceaccount=" 2"),
            make_purchase_row(3, 3, None, postedat="2022-01-15"),
        ],
    )
    out_dir = str(tmp_path / "out")
    with stopped_at_publish(1):
        upkeep.account_erasure(spark, data_dir, out_dir=out_dir)
    for expected_erased_count in (4, 0):
        report_df = upkeep.account_erasure(spark, data_dir, out_dir=out_dir)
        assert (
            sum(row.rows_erased for row in report_df.collect()) == expected_erased_count
        )
        assert set(
            collect_by_account(read_table(spark, out_dir, "accounts"), "dataset")
        ) == set(map(padded, range(2, 6)))
        assert collect_by_account(
            read_table(spark, out_dir, "kpi_snapshot"), "kpi_val_nr"
        ) == {"2": 2}
        assert collect_by_account(
            read_table(spark, out_dir, "campaign_sales"), "awardsales"
        ) == {" " * 10: 7}


def test_order_ids_are_stable_across_interruptions_and_batch_splits(
    spark, messy_dir, tmp_path
):
    with stopped_at_publish(2):
        orders.order_id_register(spark, messy_dir, datetime(2023, 1, 14), str(tmp_path))
    for split_time in (datetime(2023, 1, 14), datetime(2000, 1, 1)):
        registered_df = orders.order_id_register(
            spark, messy_dir, split_time, str(tmp_path)
        )
        assert_matches_sql(
            registered_df, messy_dir, load_sql_statement("order_id_register")
        )
    assert Store(spark, str(tmp_path)).version == 2
