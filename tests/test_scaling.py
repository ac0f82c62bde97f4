"""Tests for physical plans and for code paths specific to large or skewed data."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.builders import (
    booking,
    create_source_df,
    ladder,
    padded,
    make_tier_history_rows,
    make_purchase_row,
    make_snapshot_rows,
    write_source_tables,
)
from tests.support import (
    as_if_huge,
    assert_matches_sql,
    assert_same_rows,
    configured,
    corrupt_files,
    get_physical_plan,
    stages_run,
)
from tierwright.domain import Campaign
from tierwright.operators.hierarchy import unit_ancestors
from tierwright.operators.journal import with_layout
from tierwright.operators.merge import upsert
from tierwright.operators.ranking import amount_distribution, running_totals
from tierwright.operators.skew import ROWS_PER_TASK_SETTING, join_lookup
from tierwright.plans.catalog import discover_jobs
from tierwright.plans.kpi_runs import RESET_INPUTS, KpiRun
from tierwright.plans.statements import load_sql_statement
from tierwright.sources.outputs import HISTORY, SNAPSHOT
from tierwright.sources.store import Store
from tierwright.sources.tables import read_table

JOBS = discover_jobs()


def operators(plan: str) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def test_join_distributes_hot_key_across_partitions_even_for_duplicate_rows(spark):
    skewed_df = spark.range(0, 3000, 1, 6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 9 THEN id END AS key"
    )
    lookup_df = spark.range(2500).selectExpr("id AS key", "-id AS value")
    with as_if_huge(spark), configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"])
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 0
            ).values()
        )
        < 200
    )


def test_running_totals_split_hot_account_into_ranges_even_with_tied_timestamps(spark):
    invoices_df = spark.range(600).selectExpr(
        "id", "if(id < 400, -1, id) AS account", "0 AS time", "id % 7 - 2 AS amount"
    )
    with as_if_huge(spark):
        totals_df = running_totals(
            invoices_df.union(invoices_df), ["account"], ["time", "id"], "amount"
        )
    expected = [
        (n, sum(k % 7 - 2 for k in range(0 if n < 400 else n, n + 1)))
        for n in range(600)
    ]
    assert_same_rows(totals_df.select("id", "running_total"), expected)
    assert (
        spark.read.parquet(*totals_df.inputFiles())
        .groupBy("block")
        .count()
        .filter("count > 40")
        .isEmpty()
    )


@pytest.mark.parametrize("name", ["activity_spells", "tier_crossing_times"])
def test_unskewed_invoices_are_shuffled_once(spark, messy_dir, name):
    assert operators(get_physical_plan(JOBS[name](spark, messy_dir)))["Exchange"] == 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_single_campaign_update_is_written_by_multiple_tasks(
    spark, tmp_path, adaptive
):
    updates_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "'M1' AS dataset",
        "string(id) AS accountnumber",
        "'SEGMENT' AS kpi_cd",
        "'2022-12' AS campaign",
        "CAST(1 AS decimal(18,2)) AS kpi_value",
        "'' AS kpi_log",
    )
    store = Store(spark, str(tmp_path))
    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with as_if_huge(spark), configured(spark, settings):
        store.publish({HISTORY: updates_df})
    assert len(store.read(HISTORY).inputFiles()) >= 4


def create_tier_snapshot(spark, market: str, n_accounts: int, tier: int = 1):
    return spark.range(n_accounts, numPartitions=1).selectExpr(
        f"'{market}' AS dataset",
        "string(id) AS accountnumber",
        "'SEGMENT' AS kpi_cd",
        f"CAST({tier} AS decimal(18,2)) AS kpi_val_nr",
        "'' AS kpi_val_txt",
        "'2022-12' AS campaign",
    )


@pytest.mark.parametrize(("n_accounts", "is_broadcast"), [(100, True), (500, False)])
def test_upsert_broadcasts_keys_only_when_actual_row_count_is_small(
    spark, n_accounts, is_broadcast
):
    def create_kpi_df(n: int, value: str):
        return spark.range(n).selectExpr(
            "id", "explode(sequence(1, 6)) AS kpi", f"'{value}' AS value"
        )

    with configured(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        merged_df = upsert(
            create_kpi_df(800, "old"), create_kpi_df(n_accounts, "new"), ["id", "kpi"]
        )
        assert ("Broadcast" in get_physical_plan(merged_df)) == is_broadcast
    assert_same_rows(
        merged_df.groupBy("value").count(),
        [("new", 6 * n_accounts), ("old", 6 * (800 - n_accounts))],
    )


def test_first_close_shuffles_other_campaign_history_only_for_write_layout(
    spark, tmp_path
):
    history_rows = [
        row for n in range(3000) for row in make_tier_history_rows(n, {"2020-06": 2})
    ]
    data_dir = write_source_tables(
        tmp_path / "in",
        accounts=[
            {
                "accountnumber": padded(1),
                "removalreason": 0,
                "grouplevel": 1,
                "groupcode": "U",
            }
        ],
        org_units=[{"unitlevel": 1, "levelcode": "U", "status": 0, "mailplan": "A"}],
        tier_ladder=ladder(0, 250),
        kpi_snapshot=make_snapshot_rows(1, current_cycle=5),
        kpi_history=history_rows
        + make_tier_history_rows(1, {"2022-12": 3})
        + make_tier_history_rows(2, {"2022-12": 3}),
    )
    with as_if_huge(spark), stages_run(spark) as stages:
        JOBS["campaign_review"](spark, data_dir, out_dir=str(tmp_path / "out"))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(
        history_rows
    )
    tiers_df = (
        Store(spark, str(tmp_path / "out")).read(HISTORY).filter("kpi_cd = 'SEGMENT'")
    )
    expected = [("2020-06", 2, 3000), ("2022-12", 1, 1), ("2022-12", 3, 1)]
    assert_same_rows(tiers_df.groupBy("campaign", "kpi_value").count(), expected)


@pytest.mark.parametrize(
    "changed", [[], [None], ["a", None], ["a", ""], ["a", "", "new"]]
)
def test_upsert_by_section_matches_full_upsert_for_null_and_duplicate_keys(
    spark, monkeypatch, changed
):
    def create_history_df(account_numbers: list, campaigns: list, kpi_log: str):
        keys = [
            {"accountnumber": number, "campaign": campaign}
            for number in account_numbers
            for campaign in campaigns
        ]
        return create_source_df(
            spark,
            "kpi_history",
            [key | {"kpi_cd": "SEGMENT", "kpi_log": kpi_log} for key in keys],
        )

    monkeypatch.setattr("tierwright.operators.merge.MAX_LISTED_SECTIONS", 2)
    target_df = create_history_df(
        ["1", "1", "2", "2", None], ["a", "A", "", None], "old"
    )
    updates_df = create_history_df(["1", "3", None], changed, "new")
    with as_if_huge(spark):
        assert_same_rows(
            upsert(target_df, updates_df, HISTORY.key, "campaign"),
            upsert(target_df, updates_df, HISTORY.key),
        )


def test_large_market_is_written_by_multiple_tasks(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with as_if_huge(spark), configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.publish({SNAPSHOT: create_tier_snapshot(spark, "M1", 8000)})
    rows_per_file = Counter(
        store.read(SNAPSHOT).select(input_file_name()).collect()
    ).values()
    assert sum(rows_per_file) == 8000 and max(rows_per_file) < 8000 / 3


def test_counting_market_changes_prunes_other_market_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for tier in (1, 2):
        store.publish(
            {
                SNAPSHOT: create_tier_snapshot(spark, "M1", 50, tier).union(
                    create_tier_snapshot(spark, "M2", 50, tier)
                )
            }
        )
    corrupt_files(list(tmp_path.glob("*/*/dataset=M2/*.parquet")))
    with configured(spark, {ROWS_PER_TASK_SETTING: "12"}):
        assert_same_rows(
            Store(spark, str(tmp_path), market="M1").read(SNAPSHOT),
            create_tier_snapshot(spark, "M1", 50, 2),
        )


def test_ranks_accumulate_across_amount_buckets(spark):
    amounts = [-1000, "-0.01", 0, 0, "999.99", 1000, 1000, "1000.01", 5000]
    amounts += ["9999999999999999.98", "9999999999999999.99"]
    sales_df = create_source_df(
        spark,
        "campaign_sales",
        [booking(1, group, amount) for group in "ab" for amount in amounts],
    )
    values = [row.awardsales for row in sales_df.filter("campaign = 'a'").collect()]
    expected = [
        (
            group,
            value,
            values.count(value),
            sum(other >= value for other in values),
            len(values),
        )
        for group in "ab"
        for value in set(values)
    ]
    ranked_df = amount_distribution(sales_df, ["campaign"], "awardsales")
    assert_same_rows(
        ranked_df.select("campaign", "awardsales", "ties", "reach", "group_total"),
        expected,
    )


def test_unit_ancestors_handles_deep_hierarchies_and_cycles(spark):
    # Units 0 to 69 form a chain ending at an unknown parent. Units 70 to 89 form a cycle, and 90 is a child of 89.
    parents = {n: n - 1 for n in range(91)} | {70: 89}
    units = [
        {
            "unitlevel": 1,
            "levelcode": str(n),
            "parentlevel": 1,
            "parentcode": str(parent),
        }
        for n, parent in parents.items()
    ]
    expected = [(n, ancestor) for n in range(70) for ancestor in range(n + 1)]
    expected += [(n, ancestor) for n in range(70, 91) for ancestor in range(70, 90)] + [
        (90, 90)
    ]
    ancestors_df = unit_ancestors(create_source_df(spark, "org_units", units))
    assert_same_rows(
        ancestors_df.selectExpr("int(levelcode)", "int(ancestor_code)"), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_erasure",
        "account_scorecard",
        "achieved_sales",
        "activity_spells",
        "campaign_end_run",
        "campaign_rollover",
        "first_time_tier_manual",
        "live_tier_stream",
        "market_by_market_run",
        "order_amendments",
        "order_id_register",
        "order_payment_stream",
        "return_allocation",
        "source_integrity_audit",
        "tier_crossing_times",
        "tier_reset",
        "unit_leaderboard",
    ],
)
def test_large_table_code_paths_match_reference_sql(spark, messy_dir, name):
    with as_if_huge(spark):
        assert_matches_sql(
            JOBS[name](spark, messy_dir), messy_dir, load_sql_statement(name)
        )


def test_tables_over_broadcast_threshold_are_not_broadcast(spark, messy_dir):
    with as_if_huge(spark):
        for name in (
            "account_scorecard",
            "review_union",
            "unit_leaderboard",
            "invoice_campaign_tags",
        ):
            assert "Broadcast" not in get_physical_plan(JOBS[name](spark, messy_dir))


@pytest.mark.parametrize("name", ["order_canonical", "order_lines", "order_taxes"])
def test_large_order_tables_are_parsed_once_and_mapped_without_a_shuffle(
    spark, messy_dir, name
):
    with configured(spark, {"spark.sql.files.openCostInBytes": "1"}):
        plan = get_physical_plan(JOBS[name](spark, messy_dir))
    assert plan.count("from_json(") == 1
    assert set(operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Filter",
        "Project",
    }


def test_close_pushes_down_market_and_campaign_filters(spark, messy_dir):
    close_df = JOBS["qualified_sales_close"](spark, messy_dir, market="M02")
    pushed_filters = " ".join(
        re.findall("PushedFilters: (.*)", get_physical_plan(close_df))
    )
    assert pushed_filters.count("EqualTo(dataset,M02)") == 5
    for condition in (
        "GreaterThanOrEqual(campaign,2022-10)",
        "EqualTo(campaign,2022-11)",
        "EqualTo(mailplan,A)",
    ):
        assert condition in pushed_filters


def test_daily_run_does_not_rescan_journal_per_market(spark, tmp_path):
    markets = ["M1", "M2", "M3", "M4"]
    invoices = [
        make_purchase_row(n, 1, "2023-01-09", dataset=markets[n % 4])
        for n in range(4000)
    ]
    worklist = [
        {"dataset": market, "accountnumber": padded(1), "currcamp": "2023-01"}
        for market in markets
    ]
    data_dir = write_source_tables(tmp_path, worklist=worklist, invoices=invoices)
    with stages_run(spark) as stages:
        changes_df = JOBS["market_by_market_run"](
            spark, data_dir, closing_markets=["M1", "M3"]
        )
    assert sum(stage.inputRecords() for stage in stages) < 5 * len(invoices)
    achieved_sales_df = changes_df.filter("kpi_cd = 'ACHVD_SLS_AMT'").select(
        "dataset", "kpi_value"
    )
    assert_same_rows(achieved_sales_df, [(market, 10_000) for market in markets])


def test_change_detection_for_large_worklist_scans_each_history_once(spark, tmp_path):
    open_campaigns = ["2022-12", "2023-01", "2023-01", None]
    data_dir = write_source_tables(
        tmp_path / "in",
        worklist=[
            {"accountnumber": padded(1), "currcamp": campaign}
            for campaign in open_campaigns
        ],
        kpi_history=make_tier_history_rows(1, {"2022-11": 1, "2022-12": 1, None: 1})
        + make_tier_history_rows(2, {"2022-12": None}) * 2,
    )
    run = KpiRun(spark, data_dir, RESET_INPUTS, str(tmp_path / "out"))
    run.store.publish(
        {
            HISTORY: create_source_df(
                spark,
                "kpi_history",
                make_tier_history_rows(1, {"2022-12": None, "2023-01": 2}),
            )
        }
    )
    with as_if_huge(spark), configured(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        changes_df = run.changes_since_source(Campaign.parse("2022-12"))
        assert (
            len(re.findall("Location: .*/kpi_history", get_physical_plan(changes_df)))
            == 2
        )
        assert_same_rows(
            changes_df.select("campaign", "kpi_value"),
            [("2022-12", None), ("2023-01", 2)],
        )


def test_market_scan_prunes_other_market_partitions(spark, messy_dir, tmp_path):
    result_df = JOBS["market_scan"](spark, messy_dir, "M02", str(tmp_path))
    corrupt_files(
        [
            file
            for file in tmp_path.rglob("*.parquet")
            if file.parent.name != "dataset=M02"
        ]
    )
    assert_matches_sql(result_df, messy_dir, load_sql_statement("market_scan"))


def test_live_sales_prune_old_campaigns_despite_invalid_worklist_campaigns(
    spark, messy_rows, tmp_path
):
    # Spark reads an empty partition value back as null, so such rows cannot be partitioned by campaign.
    tables = {
        name: [row for row in rows if "" not in row.values()]
        for name, rows in messy_rows.items()
    }
    source_dir = write_source_tables(tmp_path / "flat", **tables)
    partitioned_dir = tmp_path / "partitioned"
    partition_columns = {
        "worklist": None,
        "kpi_snapshot": None,
        "invoices": "purpose",
        "campaign_sales": "campaign",
    }
    for name, column in partition_columns.items():
        read_table(spark, source_dir, name).write.parquet(
            str(partitioned_dir / f"{name}.parquet"), partitionBy=column
        )
    result_df = JOBS["achieved_sales"](spark, str(partitioned_dir))
    corrupt_files(list(partitioned_dir.glob("*/*=2021-*/*.parquet")))
    assert_matches_sql(result_df, source_dir, load_sql_statement("achieved_sales"))


def test_sales_are_unchanged_when_worklist_exceeds_max_listed_campaigns(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr("tierwright.operators.sales.MAX_LISTED_CAMPAIGNS", 2)
    assert_matches_sql(
        JOBS["achieved_sales"](spark, messy_dir),
        messy_dir,
        load_sql_statement("achieved_sales"),
    )


@pytest.mark.parametrize(
    "name", ["near_next_tier", "review_audit_sample", "order_daily_revenue"]
)
def test_top_n_and_latest_version_queries_apply_group_limit_before_shuffle(
    spark, messy_dir, name
):
    assert re.search(
        r"(row_number\(\)|rank\(.*\)), \d+, Partial",
        get_physical_plan(JOBS[name](spark, messy_dir)),
    )


def test_hot_lookup_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tierwright.operators.skew.MAX_HOT_LOOKUP_BYTES", 1000)
    skewed_df = spark.range(100).selectExpr("0L AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "repeat('x', 2000)")
    with as_if_huge(spark):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"])
        assert (
            "Broadcast" not in get_physical_plan(joined_df) and joined_df.count() == 100
        )


def test_large_first_place_tie_keeps_all_rows_distributed_across_partitions(
    spark, tmp_path
):
    data_dir = write_source_tables(
        tmp_path,
        accounts=[
            {"accountnumber": padded(n), "grouplevel": 1, "groupcode": "U"}
            for n in range(2001)
        ],
        org_units=[{"unitlevel": 1, "levelcode": "U", "status": 0}],
        campaign_sales=[booking(n, "2022-07", 100 if n else 99) for n in range(2001)],
    )
    with as_if_huge(spark), configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        leaderboard_df = JOBS["unit_leaderboard"](spark, data_dir)
        corrupt_files([tmp_path / "campaign_sales.parquet"])
        rows = leaderboard_df.select(
            "place", "market_place", spark_partition_id()
        ).collect()
    assert Counter(row[:2] for row in rows) == {(1, 1): 2000}
    assert max(Counter(row[2] for row in rows).values()) < 1000


def test_hot_account_returns_are_allocated_across_many_earlier_blocks(spark, tmp_path):
    rng = Random(4)
    amounts = [
        rng.choice([1, 2, 5, 9, -1, -3, 4, 7, -90 if n % 50 > 44 else 2])
        for n in range(400)
    ]
    invoices = [
        make_purchase_row(n, n % 2, f"2022-0{1 + n // 100}-01", amount)
        for n, amount in enumerate([-5, -5, *amounts])
    ]
    data_dir = write_source_tables(tmp_path, invoices=invoices + invoices[::3])
    with as_if_huge(spark):
        assert_matches_sql(
            JOBS["return_allocation"](spark, data_dir),
            data_dir,
            load_sql_statement("return_allocation"),
        )


@pytest.mark.parametrize(
    "name", ["current_cycle", "recent_invoice_flag", "false_dormancy_check"]
)
def test_recent_purchase_lookup_prunes_old_months_of_loaded_journal(
    spark, messy_rows, tmp_path, name
):
    capped_params = [
        row | {"pint": row["pint"] and min(row["pint"], 120)}
        for row in messy_rows["market_params"]
    ]
    source_dir = write_source_tables(
        tmp_path / "flat", **messy_rows | {"market_params": capped_params}
    )
    assert "GreaterThanOrEqual(invoicedate,2022-" in get_physical_plan(
        JOBS[name](spark, source_dir)
    )
    JOBS["invoice_journal_load"](spark, source_dir, out_dir=str(tmp_path / "loaded"))
    corrupt_files(list(tmp_path.glob("loaded/**/invoice_month=2022-0[1-8]/*.parquet")))
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path / "loaded")),
        source_dir,
        load_sql_statement(name),
    )


def test_incremental_refresh_prunes_earlier_posting_days(spark, tmp_path):
    invoices = [
        make_purchase_row(1, 1, "2022-05-01"),
        make_purchase_row(2, 1, "2023-01-07"),
        make_purchase_row(3, 1, "2023-01-08 00:00:01"),
    ]
    source_dir = write_source_tables(
        tmp_path / "flat",
        worklist=[{"accountnumber": padded(1), "currcamp": "2023-01"}],
    )
    for name in ("worklist", "campaign_sales", "tier_ladder", "kpi_snapshot"):
        read_table(spark, source_dir, name).write.parquet(
            str(tmp_path / f"daily/{name}.parquet")
        )
    journal_df = with_layout(
        create_source_df(
            spark, "invoices", [make_purchase_row(0, 1, "2022-04-01"), *invoices]
        )
    )
    journal_df.write.parquet(
        str(tmp_path / "daily/invoices.parquet"), partitionBy=["posted_day", "purpose"]
    )
    corrupt_files(list(tmp_path.glob("daily/*/posted_day=2022-05-01/*/*.parquet")))
    refreshed_df = JOBS["incremental_sales_refresh"](spark, str(tmp_path / "daily"))
    assert refreshed_df.select("new_invoices", "achieved_sales").collect() == [(1, 20)]


@pytest.mark.parametrize(
    "name",
    ["order_canonical", "order_totals_check", "order_tax_report", "order_amendments"],
)
def test_reports_on_ingested_orders_do_not_reparse_json(
    spark, messy_dir, tmp_path, name
):
    JOBS["order_ingest"](spark, messy_dir, str(tmp_path))
    result_df = JOBS[name](spark, str(tmp_path))
    assert "from_json" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, messy_dir, load_sql_statement(name))
