"""Tests for the live KPIs against manually calculated expected values."""

from datetime import date
from decimal import Decimal

from tests.builders import (
    NO_CAMPAIGN,
    booking,
    create_source_df,
    ladder,
    padded,
    make_purchase_row,
    make_snapshot_rows,
)
from tests.support import collect_by_account, key_by_account_number
from tierwright.operators import live

RUN_DATE = date(2022, 5, 15)
INACTIVITY_LIMIT_PARAMS = [{"parmcode": "REPMR0030", "pint": 90}]
CUTOFF = "2022-02-14 00:00:01"
JUST_AFTER = "2022-02-14 00:00:02"


def worklist(spark, entries):
    rows = [
        {"accountnumber": padded(n), "currcamp": "2022-05"} | entry
        for n, entry in enumerate(entries)
    ]
    return create_source_df(spark, "worklist", rows)


def create_cycle_snapshot(spark, cycles):
    rows = [
        row
        for n, cycle in enumerate(cycles)
        if cycle is not None
        for row in make_snapshot_rows(n, current_cycle=cycle)
    ]
    return create_source_df(spark, "kpi_snapshot", rows)


def test_current_cycle(spark):
    active = {"loatoassign": 8, "removalreason": 0}
    removed = {"loatoassign": 8, "removalreason": 1}
    entries, invoice_overrides, expected = zip(
        ({"loatoassign": 0}, None, 9),
        ({"loatoassign": 1, "currcamp": "2022-01"}, None, 16),
        ({"loatoassign": 2, "currcamp": "2022-01"}, None, 15),
        (active | {"lastinvoice": CUTOFF}, {}, 9),
        (active | {"lastinvoice": JUST_AFTER}, None, 2),
        (active, None, 2),
        (active | {"currcamp": "2022-13"}, None, None),
        (removed, {}, 2),
        (removed, {"invoicedate": JUST_AFTER}, 2),
        (removed, {"invoicedate": CUTOFF}, 9),
        (removed, {"invoicetype": 2}, 9),
        (removed, {"invoiceamount": 0}, 9),
        (removed, {"dataset": "another market"}, 9),
        (removed, {"invoiceaccount": "13"}, 9),
    )
    invoice_rows = [
        make_purchase_row(n, n, "2022-04-01") | fields
        for n, fields in enumerate(invoice_overrides)
        if fields is not None
    ]
    result = live.current_cycle(
        worklist(spark, entries),
        create_source_df(spark, "invoices", invoice_rows),
        create_source_df(spark, "market_params", INACTIVITY_LIMIT_PARAMS),
        RUN_DATE,
    )
    assert collect_by_account(result, "kpi_val_nr") == key_by_account_number(expected)


def test_missing_inactivity_limit_yields_no_dormant_accounts_or_recent_purchases(spark):
    entries = [{"removalreason": 0, "lastinvoice": "2001-01-01"}, {"removalreason": 1}]
    invoices_df = create_source_df(
        spark, "invoices", [make_purchase_row(1, 1, "2022-05-14")]
    )
    result = live.current_cycle(
        worklist(spark, entries),
        invoices_df,
        create_source_df(spark, "market_params", []),
        RUN_DATE,
    )
    assert collect_by_account(result, "kpi_val_nr") == key_by_account_number([2, 9])


def test_previous_cycle(spark):
    cycles, tenures, appointment_campaigns, expected = zip(
        (9, 0, "2022-05", None),
        (2, 5, "2022-01", 5),
        (3, 5, "2022-02", 2),
        (2, 4, "2022-02", 6),
        (None, 3, "2022-03", 7),
        (None, 4, "2022-03", None),
        (2, 3, NO_CAMPAIGN, 1),
        (1, 20, "2020-05", 4),
    )
    entries = [
        {"loatoassign": tenure, "purpose": campaign}
        for tenure, campaign in zip(tenures, appointment_campaigns)
    ]
    result = live.previous_cycle(
        worklist(spark, entries), create_cycle_snapshot(spark, cycles)
    )
    assert collect_by_account(result, "kpi_val_nr") == key_by_account_number(expected)


def test_achieved_sales(spark):
    tenures, cycles, last_closed_campaigns, expected = zip(
        (0, 10, "2022-05", 20),
        (1, 9, "2022-05", 70),
        (2, 8, "2022-05", 170),
        (9, 10, "2022-05", 20),
        (9, 2, "2022-03", 20),
        (9, 2, "2022-04", 120),
        (9, 2, "2022-05", 170),
        (None, None, "2022-05", 170),
        (2, 2, NO_CAMPAIGN, 20),
    )
    entries = [
        {"loatoassign": tenure, "lastcampend": campaign, "currcamp": "2022-06"}
        for tenure, campaign in zip(tenures, last_closed_campaigns)
    ]
    sales_rows, invoice_rows = [], []
    for n in range(len(entries)):
        sales_rows += [
            booking(n, "2022-03", 40),
            booking(n, "2022-04", 100),
            *[booking(n, "2022-05", 25)] * 2,
        ]
        sales_rows.append(booking(n, "2022-05", 999) | {"accountnumber": str(n)})
        invoice_rows += [
            make_purchase_row(n, n, "2022-06-01", 30),
            make_purchase_row(-n, n, "2022-06-02", -10, invoicetype=2),
        ]
        invoice_rows.append(
            make_purchase_row(100 + n, n, "2022-06-03", 999, purpose="2022-07")
        )
    result = live.achieved_sales(
        worklist(spark, entries),
        create_cycle_snapshot(spark, cycles),
        create_source_df(spark, "campaign_sales", sales_rows),
        create_source_df(spark, "invoices", invoice_rows),
    )
    assert collect_by_account(result, "kpi_val_nr") == key_by_account_number(expected)


def test_achieved_tier_and_gap(spark):
    cycles, amounts, expected_tiers, expected_gaps = zip(
        (1, -40, 1, 290),
        (1, "249.99", 1, Decimal("0.01")),
        (1, 250, 2, 750),
        (1, 1000, 3, None),
        (1, None, None, None),
        (3, 500, None, None),
        (2, 5, None, 5),
        (2, 300, 4, 200),
    )
    threshold_rows = ladder(0, 250, 1000, cycles=[1]) + ladder(
        10, None, 500, 300, cycles=[2]
    )
    snapshot_rows = [
        row
        for n, (cycle, amount) in enumerate(zip(cycles, amounts))
        for row in make_snapshot_rows(n, current_cycle=cycle, achieved_sales=amount)
    ]
    worklist_df = worklist(spark, [{}] * len(cycles))
    inputs = (
        worklist_df,
        create_source_df(spark, "kpi_snapshot", snapshot_rows),
        create_source_df(spark, "tier_ladder", threshold_rows),
    )
    assert collect_by_account(
        live.achieved_tier(*inputs), "kpi_val_nr"
    ) == key_by_account_number(expected_tiers)
    assert collect_by_account(
        live.next_tier_gap(*inputs), "kpi_val_nr"
    ) == key_by_account_number(expected_gaps)


def test_next_tier_date(spark):
    tenures, cycles, open_campaigns, expected = zip(
        (0, 15, "2022-11", "20230201"),
        (1, 8, "2022-05", "20220701"),
        (2, 7, "2022-05", "20220601"),
        (9, 9, "2022-05", "20220801"),
        (9, 2, "2022-04", "20220701"),
        (9, 2, "2022-05", "20220701"),
        (9, 2, "2022-06", "20220701"),
        (9, 3, "2022-08", None),
    )
    entries = [
        {"loatoassign": tenure, "currcamp": campaign}
        for tenure, campaign in zip(tenures, open_campaigns)
    ]
    end_dates = ["2022-05-31", "2022-06-30", "2022-07-31", "2023-01-31"]
    calendar_rows = [
        {"campnumber": end_date[:7], "enddate": end_date} for end_date in end_dates
    ]
    result = live.next_tier_date(
        worklist(spark, entries),
        create_cycle_snapshot(spark, cycles),
        create_source_df(spark, "campaign_calendar", calendar_rows),
    )
    assert collect_by_account(result, "kpi_val_txt") == key_by_account_number(expected)
