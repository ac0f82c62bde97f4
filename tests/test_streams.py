"""A stream's result depends neither on the order of arrival, nor on its batches, nor on stops in between."""

from random import Random

import pytest

from tests.builders import (
    delivery,
    ladder,
    padded,
    make_purchase_row,
    make_snapshot_rows,
    write_parquet_file,
    write_source_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_account,
    configured,
    corrupt_files,
    run_sql,
    stopped_at_publish,
)
from tierwright.plans.orders.jobs import order_export
from tierwright.plans.review import jobs as review
from tierwright.plans.statements import load_sql_statement
from tierwright.plans.streams import jobs
from tierwright.sources.arrivals import BATCH_BYTES_CONFIG_KEY, read_file_stream
from tierwright.sources.outputs import LIVE_TIERS, ORDER_PAYMENTS, PAYMENT_TIMES
from tierwright.sources.store import Store
from tierwright.sources.tables import read_tables
from tierwright.streaming.invoices import track_tiers
from tierwright.streaming.orders import read_mapped_orders, track_payments


def split_into_three_batches(rows):
    rows = Random(0).sample(rows, len(rows))
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.live_tier_stream, "invoices"),
        (jobs.inactivity_stream, "invoices"),
        (jobs.kpi_edit_stream, "kpi_edits"),
        (jobs.order_volume_stream, "shop_orders"),
        (jobs.order_payment_stream, "shop_orders"),
    ],
)
def test_stops_and_replayed_batches_change_nothing(
    spark, messy_dir, messy_rows, tmp_path, job, table
):
    def run():
        return job(
            spark,
            messy_dir,
            arrivals_dir=str(tmp_path / "in"),
            out_dir=str(tmp_path / "out"),
        )

    first, second, third = split_into_three_batches(messy_rows[table])
    write_parquet_file(tmp_path / "in/1.parquet", table, first)
    with stopped_at_publish(1):
        run()
    run()
    published = Store(spark, str(tmp_path / "out")).version
    write_parquet_file(tmp_path / "in/2.parquet", table, second)
    # The table has the second batch but the stream's checkpoint does not, so Spark delivers it again.
    with stopped_at_publish(1, just_after=True):
        run()
    run()
    write_parquet_file(tmp_path / "in/3.parquet", table, third)
    assert_matches_sql(run(), messy_dir, load_sql_statement(job.__name__))
    assert Store(spark, str(tmp_path / "out")).version == published + 2


def test_each_delivery_is_mapped_or_rejected_exactly_once(
    spark, messy_dir, messy_rows, tmp_path
):
    for n, rows in enumerate(split_into_three_batches(messy_rows["shop_orders"])):
        write_parquet_file(tmp_path / f"in/{n}.parquet", "shop_orders", rows)
        mapped = jobs.order_stream(
            spark, messy_dir, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_matches_sql(mapped, messy_dir, load_sql_statement("order_canonical"))
    rejects = f"""
        SELECT delivery_id, market_code, sent_at, received_at, payload, reject_reason
        FROM ({load_sql_statement("judged_deliveries")}) WHERE reject_reason IS NOT NULL
    """
    rejected = read_mapped_orders(Store(spark, str(tmp_path / "out")), rejected=True)
    assert_same_rows(rejected, run_sql(messy_dir, rejects).rows)


def test_a_replayed_table_comes_in_several_batches_and_only_once(
    spark, messy_dir, tmp_path
):
    with stopped_at_publish(4):
        jobs.live_tier_stream(spark, messy_dir, out_dir=str(tmp_path))
    resumed = jobs.live_tier_stream(spark, messy_dir, out_dir=str(tmp_path))
    assert_matches_sql(resumed, messy_dir, load_sql_statement("live_tier_stream"))
    assert (
        Store(spark, str(tmp_path)).progress["live_tiers_batch"]
        == jobs.REPLAY_BATCHES - 1
    )


def test_a_table_of_many_files_is_replayed_without_a_copy(
    spark, messy_dir, messy_rows, tmp_path
):
    for n, rows in enumerate(split_into_three_batches(messy_rows["shop_orders"])):
        write_parquet_file(
            tmp_path / f"in/shop_orders.parquet/{n}.parquet", "shop_orders", rows
        )
    hours = jobs.order_volume_stream(
        spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out")
    )
    assert_matches_sql(hours, messy_dir, load_sql_statement("order_volume_stream"))
    assert "shop_orders_arrivals" not in Store(spark, str(tmp_path / "out")).folders


def test_a_late_opening_lets_an_earlier_payment_count_in_a_running_stream(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    store = Store(spark, str(tmp_path / "out"))
    query = track_payments(
        read_file_stream(spark, str(tmp_path / "in"), "shop_orders"),
        store,
        every="100 milliseconds",
    )
    seen = []
    try:
        for n, (status, minute) in enumerate(
            [("paid", 20), ("pending", 30), ("paid", 40), ("authorized", 10)]
        ):
            version = delivery(
                n, {"id": 1, "financial_status": status}, f"2022-12-01 09:{minute}"
            )
            write_parquet_file(tmp_path / "draft.parquet", "shop_orders", [version])
            (tmp_path / "draft.parquet").rename(tmp_path / f"in/{n}.parquet")
            query.processAllAvailable()
            seen.append(
                store.read(ORDER_PAYMENTS)
                .selectExpr("minute(opened_at)", "minute(paid_at)")
                .first()
            )
    finally:
        query.stop()
    assert seen == [None, (30, None), (30, 40), (10, 20)]


def test_replayed_batches_are_bounded_in_bytes(spark, tmp_path):
    for n in range(5):
        write_parquet_file(
            tmp_path / f"in/shop_orders.parquet/{n}.parquet",
            "shop_orders",
            [delivery(n, {"id": n})],
        )
    with configured(spark, {BATCH_BYTES_CONFIG_KEY: "1"}):
        assert (
            jobs.order_stream(
                spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out")
            ).count()
            == 5
        )
    assert len(list(tmp_path.glob("out/checkpoints/*/commits/[0-9]"))) == 5


def test_the_stream_writes_the_same_documents_as_an_export(spark, messy_dir, tmp_path):
    def lines(pattern):
        return sorted(
            line
            for file in tmp_path.glob(pattern)
            for line in file.read_bytes().splitlines()
        )

    own_id = "concat('WEB/', detail.id)"
    streamed = jobs.order_stream(
        spark, messy_dir, out_dir=str(tmp_path / "stream"), target_id=own_id
    )
    order_export(
        spark, messy_dir, export_dir=str(tmp_path / "export"), target_id=own_id
    )
    assert lines("stream/*/verdict=accepted/*.json") == lines("export/*.json") != []
    assert all(
        order.targetOrderId == f"WEB/{order.sourceOrderId}"
        for order in streamed.collect()
    )


def test_a_streamed_tier_reaches_the_reviews_and_keeps_what_the_store_had(
    spark, tmp_path
):
    member = {
        "accountnumber": padded(1),
        "loatoassign": 9,
        "removalreason": 0,
        "reappcamp": "\x02",
    }
    edit = {
        "edit_id": 1,
        "campaign": "2022-11",
        "edited_at": "2022-11-20",
    } | make_snapshot_rows(1, official_tier=4)[0]
    data_dir = write_source_tables(
        tmp_path / "in",
        accounts=[member | {"grouplevel": 1, "groupcode": "U"}],
        worklist=[
            member | {"currcamp": "2022-11", "lastcampend": "2022-10"},
            {"accountnumber": padded(2), "currcamp": "2022-11"},
        ],
        org_units=[{"unitlevel": 1, "levelcode": "U", "status": 0, "mailplan": "A"}],
        kpi_snapshot=make_snapshot_rows(1, current_cycle=4, official_tier=2)
        + make_snapshot_rows(2, current_cycle=15, official_tier=3),
        kpi_edits=[edit],
    )
    out_dir = str(tmp_path / "out")
    review.reappointment_review(spark, data_dir, out_dir=out_dir)
    tiers = jobs.kpi_edit_stream(spark, data_dir, out_dir=out_dir).filter(
        "kpi_cd = 'SEGMENT'"
    )
    assert collect_by_account(tiers, "kpi_val_nr", "edit_id") == {
        "1": (4, 1),
        "2": (1, None),
    }
    assert collect_by_account(
        review.first_time_tier_manual(spark, out_dir), "kpi_value"
    ) == {"1": 4}
    closed = review.campaign_review(spark, data_dir, "2022-11", "A", out_dir=out_dir)
    assert collect_by_account(closed.filter("kpi_cd = 'SEGMENT'"), "kpi_value") == {
        "1": 4
    }


def test_a_batch_of_payments_reads_no_stored_table_and_is_logged_once(spark, tmp_path):
    def deliver(n, status):
        version = delivery(
            n, {"id": 1, "financial_status": status}, f"2022-12-01 09:0{n}"
        )
        write_parquet_file(tmp_path / f"in/{n}.parquet", "shop_orders", [version])

    def run():
        jobs.order_payment_stream(
            spark,
            str(tmp_path / "in"),
            arrivals_dir=str(tmp_path / "in"),
            out_dir=out_dir,
        )

    out_dir = str(tmp_path / "out")
    deliver(1, "pending")
    deliver(5, "paid")
    with stopped_at_publish(1, just_after=True):
        run()
    run()
    assert Store(spark, out_dir).read(PAYMENT_TIMES).count() == 1
    corrupt_files(list(tmp_path.glob("out/*/*/*.parquet")))
    deliver(3, "paid")
    run()
    latest = spark.read.parquet(Store(spark, out_dir).paths(ORDER_PAYMENTS)[-1])
    assert latest.selectExpr("minute(opened_at)", "minute(paid_at)").collect() == [
        (1, 3)
    ]


def test_a_batch_of_invoices_does_not_read_the_worklist_again(spark, tmp_path):
    worklist = [{"accountnumber": padded(n), "currcamp": "2023-01"} for n in range(50)]
    data_dir = write_source_tables(
        tmp_path / "source", worklist=worklist, tier_ladder=ladder(0, 15)
    )
    tables = read_tables(
        spark, data_dir, "worklist", "kpi_snapshot", "campaign_sales", "tier_ladder"
    )
    write_parquet_file(
        tmp_path / "in/1.parquet", "invoices", [make_purchase_row(1, 7, "2023-01-02")]
    )
    write_parquet_file(
        tmp_path / "2.parquet",
        "invoices",
        [make_purchase_row(2, 7, "2023-01-03"), make_purchase_row(3, 8, "2023-01-03")],
    )
    store = Store(spark, str(tmp_path / "out"))
    arriving = read_file_stream(spark, str(tmp_path / "in"), "invoices")
    query = track_tiers(arriving, *tables, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        corrupt_files(
            [
                tmp_path / "source/worklist.parquet",
                *tmp_path.glob("out/closed_standing/*/*.parquet"),
            ]
        )
        (tmp_path / "2.parquet").rename(tmp_path / "in/2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_account(store.read(LIVE_TIERS), "achieved_sales") == {
        "7": 20,
        "8": 10,
    }
