"""Test reports and audits on small synthetic datasets against hand-calculated results.

Each example includes a null and either a tie or a boundary value. The market is constant and is omitted.
"""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.builders import (
    NO_CAMPAIGN,
    booking,
    delivery,
    discount,
    ladder,
    padded,
    make_tier_history_rows,
    price,
    make_purchase_row,
    make_snapshot_rows,
    write_source_tables,
)
from tests.support import assert_same_rows
from tierwright.plans.catalog import discover_jobs

LADDER = ladder(0, 100, 300)
CENT = Decimal("0.01")


class WorkedExample(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    options: dict = {}


def account(number, unit="U", **other) -> dict:
    return {"accountnumber": padded(number), "grouplevel": 1, "groupcode": unit} | other


def unit(code, parent=None, **other) -> dict:
    return {
        "unitlevel": 1,
        "levelcode": code,
        "parentlevel": 1,
        "parentcode": parent,
        "status": 0,
    } | other


def make_queue_row(number, **other) -> dict:
    defaults = {
        "loatoassign": 9,
        "removalreason": 0,
        "currcamp": "2023-01",
        "lastcampend": "2022-12",
    }
    return {"accountnumber": padded(number)} | defaults | other


def make_booking_rows(number, amounts: dict) -> list[dict]:
    return [booking(number, campaign, amount) for campaign, amount in amounts.items()]


def invoices(*rows: tuple) -> list[dict]:
    """Build invoice rows from (account, date, amount, optional dict of extra columns) tuples. IDs start at 1."""
    return [
        make_purchase_row(invoice_id, *row[:3], **dict(*row[3:]))
        for invoice_id, row in enumerate(rows, start=1)
    ]


def make_review_rows(
    number, tier, sales, note="AWS: 0", campaign="2022-09"
) -> list[dict]:
    base_row = {"accountnumber": str(number), "campaign": campaign, "kpi_log": note}
    return [
        base_row | {"kpi_cd": "SEGMENT", "kpi_value": tier},
        base_row | {"kpi_cd": "QLFD_SLS_AMT", "kpi_value": sales},
    ]


def make_delivery_rows(*details: dict) -> list[dict]:
    """Build deliveries with the same send time, so the version listed last is current. Duplicate the first row."""
    rows = [
        delivery(delivery_id, detail)
        for delivery_id, detail in enumerate(details, start=1)
    ]
    return rows + rows[:1]


def line(sku, quantity=1, amount="10", **other) -> dict:
    return {"sku": sku, "quantity": quantity} | price(amount) | other


def taxes(*amounts, rate=0.2) -> dict:
    return {
        "tax_lines": [
            {"title": "VAT", "price": amount, "rate": rate} for amount in amounts
        ]
    }


EXAMPLES = {
    "review_backfill": WorkedExample(
        {
            "campaign_sales": make_booking_rows(
                1, {"2021-02": 999, "2021-03": 60, "2021-04": None, "2021-05": 40}
            )
            + make_booking_rows(1, {"2021-09": 500}),
            "tier_ladder": LADDER,
        },
        [
            ("1", "2021-03", 1, 0, 1, False),
            ("1", "2021-04", 2, 0, 1, False),
            ("1", "2021-05", 3, 100, 2, True),
            ("1", "2021-06", 4, 40, 1, False),
            ("1", "2021-07", 5, 40, 1, False),
            ("1", "2021-08", 6, 40, 1, False),
            ("1", "2021-09", 1, 0, 1, False),
        ],
        {"last_campaign": "2021-09"},
    ),
    "trailing_sales": WorkedExample(
        {
            "campaign_sales": make_booking_rows(
                1, {"2021-11": 5, "2022-01": None, "2022-02": -7, "2022-13": 99}
            )
            + [booking(1, "2021-11", 5) | {"accountnumber": "1"}]
        },
        [
            ("1", "2021-11", 10, 10, 1),
            ("1", "2022-01", 0, 10, 2),
            ("1", "2022-02", -7, -7, 2),
        ],
    ),
    "kpi_pivot": WorkedExample(
        {
            "kpi_snapshot": make_snapshot_rows(1, official_tier=2, current_cycle=None)
            + [
                {
                    "accountnumber": "1",
                    "kpi_cd": "NEW_SGMT_LVL_DT",
                    "kpi_val_nr": 9,
                    "kpi_val_txt": "20230401",
                }
            ]
            + [{"accountnumber": "2", "kpi_cd": "segment", "kpi_val_nr": 3}]
        },
        [
            (
                "1",
                *[None] * 6,
                2,
                None,
                "20230401",
                ["CURR_CYCL_ID_NR", "NEW_SGMT_LVL_DT", "SEGMENT"],
            )
        ],
    ),
    "mailplan_population": WorkedExample(
        {
            "accounts": [
                account(1, loatoassign=3, removalreason=0),
                account(2, loatoassign=4, removalreason=7),
                *(
                    account(3),
                    account(4, "closed"),
                    account(5, "planless"),
                    account(6, "u"),
                ),
            ],
            "org_units": [
                unit("U", mailplan="a"),
                unit("closed", mailplan="A", status=1),
                unit("planless"),
            ],
            "kpi_snapshot": make_snapshot_rows(1, current_cycle=5, previous_cycle=None)
            + make_snapshot_rows(2, current_cycle=4),
        },
        [
            ("1", "a", *[True] * 5),
            ("2", "a", False, False, False, True, False),
            ("3", "a", *[False] * 5),
        ],
    ),
    "kpi_as_of": WorkedExample(
        {
            "kpi_history": make_tier_history_rows(
                1, {"2022-03": 3, "2022-06": None, "2022-07": 4}
            )
            + make_tier_history_rows(2, {"2020-12": 2, "2021-13": 5})
        },
        [("1", "SEGMENT", "2022-06", None, None), ("2", "SEGMENT", "2020-12", 2, None)],
    ),
    "sales_reconciliation": WorkedExample(
        {
            "invoices": invoices(
                (1, "2022-11-01", 10),
                (2, "2022-11-01", 5),
                (3, "2022-11-01", None),
                (1, "2022-12-01", 9),
            ),
            "campaign_sales": [
                booking(1, "2022-11", "10.01"),
                booking(4, "2022-10", 3),
            ],
        },
        [
            ("1", "2022-11", 10, 10 + CENT, CENT, "differs"),
            ("2", "2022-11", 5, None, -5, "not_booked"),
            ("4", "2022-10", None, 3, 3, "not_invoiced"),
        ],
    ),
    "audit_note_check": WorkedExample(
        {
            "kpi_history": make_review_rows(1, 1, "-0.50", "AWS: -.5")
            + make_review_rows(2, 1, 5, "AWS: 5\n")
            + make_review_rows(3, 1, None, "AWS: 0")
            + make_review_rows(4, 1, 5, "AWS: 5.01")
            + make_review_rows(5, 1, 5, None)
        },
        [
            ("2", "2022-09", "AWS: 5\n", None, 5, "unreadable"),
            ("3", "2022-09", "AWS: 0", 0, None, "no_sales"),
            ("4", "2022-09", "AWS: 5.01", 5 + CENT, 5, "differs"),
        ],
    ),
    "tier_override_check": WorkedExample(
        {
            "kpi_history": make_review_rows(1, 3, 300)
            + make_review_rows(2, 3, "299.99")
            + make_review_rows(3, 2, 50)
            + make_review_rows(4, 3, None)
            + make_review_rows(5, 2, 100, campaign="2022-06")
            + make_review_rows(6, 3, 0, campaign="2022-08"),
            "tier_ladder": ladder(0, 100, 300, cycles=[3]) + ladder(0, 50, cycles=[11]),
        },
        [
            ("2", "2022-09", 3, 300 - CENT, 2, "AWS: 0", "override"),
            ("5", "2022-06", 2, 100, None, "AWS: 0", "ungradable"),
        ],
    ),
    "late_invoice_tier_changes": WorkedExample(
        {
            "invoices": invoices(
                (1, "2022-09-30 23:59:59", 100, {"postedat": "2022-10-01"}),
                (2, "2022-09-01", 100, {"postedat": "2022-09-30 23:59:59"}),
                (3, None, 100, {"postedat": "2022-10-05", "purpose": "2022-09"}),
                (4, "2022-10-01", 100, {"purpose": "2022-09"}),
            ),
            "campaign_calendar": [{"campnumber": "2022-09", "enddate": "2022-09-30"}],
            "tier_ladder": LADDER,
        },
        [("1", "2022-Q3", 0, 100, 1, 2)],
    ),
    "post_review_returns": WorkedExample(
        {
            "invoices": invoices(
                *(
                    (1, "2021-11-01", 100),
                    (1, "2021-12-01", None),
                    (1, "2022-01-01", -CENT),
                    (1, "2022-01-02", 50),
                ),
                *(
                    (2, "2021-12-01", 110),
                    (2, "2022-01-01", -10),
                    (2, "2022-02-01", -99),
                ),
            ),
            "tier_ladder": LADDER,
        },
        [("1", "2021-Q4", 100, CENT, 2, 1)],
    ),
    "return_allocation": WorkedExample(
        {
            "invoices": invoices(
                *(
                    (1, "2022-01-01", 10),
                    (1, "2022-02-01", 5),
                    (1, "2022-02-01", -8),
                    (1, "2022-03-01", -9),
                ),
                *((1, "2022-03-01", 50), (1, None, -1), (1, "2022-04-01", None)),
            )
            * 2
        },
        [
            ("1", 3, 2, "2022-02", "2022-02", 5),
            ("1", 3, 1, "2022-02", "2022-01", 3),
            ("1", 4, 1, "2022-03", "2022-01", 7),
            ("1", 4, None, "2022-03", None, 2),
        ],
    ),
    "padding_sales_check": WorkedExample(
        {
            "worklist": [
                make_queue_row(1),
                make_queue_row(1),
                make_queue_row(2),
                make_queue_row(3),
            ],
            "kpi_snapshot": make_snapshot_rows(1, current_cycle=1),
            "invoices": invoices(
                (1, "2023-01-02", 60),
                *(
                    (1, "2023-01-02", 40, {"invoiceaccount": " 1"}),
                    (1, "2022-12-02", 99, {"invoiceaccount": "1"}),
                ),
                *(
                    (2, "2023-01-02", 5, {"invoiceaccount": "2"}),
                    (3, "2023-01-02", None, {"invoiceaccount": "3"}),
                ),
            ),
            "tier_ladder": LADDER,
        },
        [("1", 60, 40, 1, 2), ("2", 0, 5, None, None)],
    ),
    "tier_distribution": WorkedExample(
        {
            "kpi_history": make_review_rows(1, 2, 100)
            + make_review_rows(2, 2, None)
            + make_review_rows(3, None, 7)
            + make_review_rows(4, 3, 1)[:1]
        },
        [
            ("2022-09", 2, 2, 0.5, 100),
            ("2022-09", None, 1, 0.25, 7),
            ("2022-09", 3, 1, 0.25, 0),
        ],
    ),
    "tier_migration": WorkedExample(
        {
            "kpi_history": make_tier_history_rows(
                1, {"2022-06": 2, "2022-09": 3, "2022-12": 1}
            )
            + make_tier_history_rows(
                2, {"2022-03": None, "2022-06": 2, "2022-08": 4, "2022-10": 4}
            )
        },
        [("2022-06", 2, 3, 1, 0.5), ("2022-06", 2, None, 1, 0.5)],
    ),
    "tier_mix_projection": WorkedExample(
        {
            "kpi_history": make_tier_history_rows(1, {"2022-06": 1, "2022-09": 2})
            + make_tier_history_rows(2, {"2022-06": 1, "2022-09": None})
            + make_tier_history_rows(3, {"2020-12": 2, "2022-09": 1})
        },
        [(0, 1, 1.0), (0, 2, 1.0), *((horizon, 2, 1.5) for horizon in range(1, 13))],
    ),
    "tier_milestones": WorkedExample(
        {
            "accounts": [
                account(1, reappcamp=NO_CAMPAIGN),
                account(2, reappcamp="2022-03"),
            ],
            "kpi_history": make_tier_history_rows(
                1,
                {
                    "2021-02": 9,
                    "2021-03": 2,
                    "2021-06": 2,
                    "2021-09": None,
                    "2022-03": 3,
                },
            )
            + make_tier_history_rows(2, {"2022-02": 5, "2022-03": 1})
            + make_tier_history_rows(3, {"2022-03": 1}),
        },
        [
            ("1", "2021-03", 2, None, None),
            ("1", "2022-03", 3, 2, 12),
            ("2", "2022-03", 1, None, None),
        ],
    ),
    "sales_by_tier_held": WorkedExample(
        {
            "kpi_history": make_tier_history_rows(1, {"2020-12": 2, "2022-06": None})
            + make_tier_history_rows(2, {"2022-06": 3}),
            "invoices": invoices(
                (1, "2022-06-01", 4),
                (1, "2022-06-02", -1),
                (1, "2022-07-01", 5),
                (2, "2022-06-01", None),
            ),
        },
        [
            ("2022-06", 2, 2, 1, 3),
            ("2022-07", None, 1, 1, 5),
            ("2022-06", None, 1, 1, 0),
        ],
    ),
    "demotion_risk": WorkedExample(
        {
            "worklist": [
                make_queue_row(1),
                make_queue_row(2),
                make_queue_row(3),
                make_queue_row(4, loatoassign=2),
                make_queue_row(5, removalreason=1),
            ],
            "kpi_snapshot": [
                row
                for n in range(1, 6)
                for row in make_snapshot_rows(n, official_tier=None if n == 3 else 3)
            ],
            "invoices": invoices((1, "2023-01-02", -20), (2, "2023-01-02", 300)),
            "campaign_calendar": [{"campnumber": "2023-03", "enddate": "2023-03-31"}],
            "tier_ladder": LADDER,
        },
        [("1", 3, 1, -20, 320, "20230401")],
    ),
    "ladder_what_if": WorkedExample(
        {
            "campaign_sales": make_booking_rows(1, {"2022-06": 500, "2022-07": 90})
            + make_booking_rows(2, {"2022-09": None}),
            "tier_ladder": ladder(1, 100),
        },
        [
            (percent, 1, tier, 1, 90)
            for percent, tier in {80: 2, 90: 2, 110: 1, 125: 1}.items()
        ]
        + [(percent, None, None, 1, 0) for percent in (80, 90, 110, 125)],
    ),
    "ladder_calibration": WorkedExample(
        {
            "campaign_sales": [
                booking(n, "2022-08", amount)
                for n, amount in enumerate([50, 40, 30, 30, 10, 0, None])
            ]
        },
        [
            ("2022-Q3", 2, 30, 4),
            ("2022-Q3", 3, 40, 2),
            *(("2022-Q3", tier, 50, 1) for tier in (4, 5, 6)),
        ],
    ),
    "sales_rollup": WorkedExample(
        {
            "accounts": [account(1)],
            "org_units": [unit("U", mailplan="A", status=1)],
            "campaign_sales": make_booking_rows(1, {"2022-01": 1, "2022-02": 2})
            + make_booking_rows(2, {"2022-01": None}),
        },
        [
            (False, "A", False, "2022-01", 1, 1),
            (False, "A", False, "2022-02", 2, 1),
            (False, "A", True, None, 3, 1),
            (False, None, False, "2022-01", 0, 1),
            (False, None, True, None, 0, 1),
            (True, None, False, "2022-01", 1, 2),
            (True, None, False, "2022-02", 2, 1),
            (True, None, True, None, 3, 2),
        ],
    ),
    "org_sales_rollup": WorkedExample(
        {
            "org_units": [
                unit("top", parent="top"),
                unit("U", parent="top"),
                unit("alone"),
            ],
            "accounts": [
                account(1, removalreason=0),
                account(2, "top"),
                account(3, "unknown", removalreason=0),
            ],
            "campaign_sales": make_booking_rows(
                1, {"2022-06": 99, "2022-07": 1, "2022-08": None}
            )
            + make_booking_rows(2, {"2022-09": 2, "2022-10": 99})
            + make_booking_rows(3, {"2022-09": 99}),
        },
        [(1, "top", 2, 1, 3), (1, "U", 1, 1, 1), (1, "alone", 1, 0, 0)],
    ),
    "unit_leaderboard": WorkedExample(
        {
            "org_units": [unit("U"), unit("V")],
            "accounts": [*map(account, range(6)), account(6, "V")],
            "campaign_sales": [
                booking(n, "2022-08", amount)
                for n, amount in enumerate([9, 9, 5, 5, 4, None, 7])
            ],
        },
        [("2022-Q3", str(n), 1, "U", 9, 1, 1) for n in (0, 1)]
        + [("2022-Q3", str(n), 1, "U", 5, 3, 4) for n in (2, 3)]
        + [("2022-Q3", "6", 1, "V", 7, 1, 3)],
    ),
    "newcomer_cohorts": WorkedExample(
        {
            "campaign_sales": make_booking_rows(
                1, {"2021-01": None, "2021-02": 0, "2021-03": 5, "2022-01": 7}
            )
            + make_booking_rows(2, {"2021-03": 1, "2021-04": -1})
            + make_booking_rows(3, {"2021-02": 1, "2021-03": 1})
        },
        [("2021-03", 0, 2, 6, 2, 1.0), ("2021-03", 10, 1, 7, 2, 0.5)],
    ),
    "order_totals_check": WorkedExample(
        {
            "shop_orders": make_delivery_rows(
                {
                    "id": 1,
                    "subtotal_price": "10.01",
                    "total_tax": 0,
                    "line_items": [line("a"), line("b", None)],
                },
                {"id": 2, "subtotal_price": 99},
                {
                    "id": 2,
                    "subtotal_price": 0,
                    "total_tax": 3,
                    "shipping_lines": [taxes(1, 2, None)],
                },
                {"id": 3, "subtotal_price": 0},
            )
        },
        [("1", 10, 0, CENT, 0), ("3", 0, 0, 0, None)],
    ),
    "order_tax_report": WorkedExample(
        {
            "shop_orders": make_delivery_rows(
                {
                    "id": 1,
                    "created_at": "2022-11-30T23:59:59-08:00",
                    "line_items": [line("a", 2) | taxes(4, None)],
                },
                {
                    "id": 2,
                    "created_at": "2022-02-29",
                    "shipping_lines": [taxes(1, rate=None)],
                },
            )
        },
        [
            ("2022-11", None, "line", "VAT", Decimal("0.2"), 2, 4, 40),
            (None, None, "charge", "VAT", None, 1, 1, 0),
        ],
    ),
    "discount_code_usage": WorkedExample(
        {
            "shop_orders": make_delivery_rows(
                {
                    "id": 1,
                    "customer": {"id": 7},
                    "subtotal_price": 5,
                    "discount_codes": [{"code": "X"}] * 2,
                },
                {
                    "id": 2,
                    "customer": {"id": 7},
                    "line_items": [discount(2)],
                    "discount_codes": [{"code": "X"}],
                },
                {
                    "id": 3,
                    "subtotal_price": 1,
                    "discount_codes": [{"code": code} for code in ("X", "x", "", None)],
                },
            )
        },
        [(None, "X", 3, 1, 1, 2, 6), (None, "x", 1, 0, 0, 0, 1)],
    ),
    "top_items": WorkedExample(
        {
            "shop_orders": make_delivery_rows(
                {
                    "id": 1,
                    "line_items": [
                        line("z"),
                        line("z", 2),
                        line("z", None),
                        line(""),
                        line(None),
                    ],
                },
                {"id": 2, "line_items": [line(f"item {n:02d}") for n in range(25)]},
            )
        },
        [
            (None, 1, "z", 30, 3, 1),
            *((None, n + 2, f"item {n:02d}", 10, 1, 1) for n in range(19)),
        ],
    ),
    "frequent_item_sets": WorkedExample(
        {
            "shop_orders": make_delivery_rows(
                *(
                    {"id": n, "line_items": [line(sku) for sku in skus]}
                    for n, skus in enumerate(["abc", "cba", "aab", "c", [None, ""]])
                )
            )
        },
        [(["a", "b"], 3, 0.75)],
    ),
    "order_field_drift": WorkedExample(
        {
            "shop_orders": make_delivery_rows(
                {"id": 1, "name": None, "Name": {}},
                {"id": 1, "name": ""},
                {"gift": True},
            )
        },
        [
            ("2022-12", "id", 2, 0, 2, True),
            ("2022-12", "name", 2, 1, 2, True),
            ("2022-12", "Name", 1, 0, 2, False),
        ],
    ),
    "order_amendments": WorkedExample(
        {
            "shop_orders": make_delivery_rows(
                {"id": 1, "line_items": [line("a", 2), line(None, None)]},
                {"id": 1, "line_items": [line(None, None), line("a"), line("a")]},
                {"id": 1, "line_items": [line("a", 2, "9")]},
            )
        },
        [
            *(("1", 1, 1, "a", "added", 2, 20), ("1", 1, 1, None, "added", 0, 0)),
            *(("1", 3, 3, "a", "changed", 0, -2), ("1", 3, 3, None, "removed", 0, 0)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by job name."""

    def run_example(name, data_dir):
        result_df = discover_jobs()[name](
            spark,
            write_source_tables(data_dir, **EXAMPLES[name].tables),
            **EXAMPLES[name].options,
        )
        return result_df.drop("dataset", "marketCode", "market_code").collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_example
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)


def test_false_dormancy_cutoff_is_one_second_after_midnight(spark, tmp_path):
    cutoff = "2023-01-05 00:00:01"
    after_cutoff = "2023-01-05 00:00:01.000001"
    last_invoice_by_account = {1: cutoff, 2: cutoff, 3: after_cutoff, 4: None}
    data_dir = write_source_tables(
        tmp_path,
        market_params=[{"parmcode": "REPMR0030", "pint": 10}],
        worklist=[
            make_queue_row(n, lastinvoice=timestamp)
            for n, timestamp in last_invoice_by_account.items()
        ]
        + [make_queue_row(5, lastinvoice=cutoff, loatoassign=2)],
        invoices=invoices(
            (1, after_cutoff, 1),
            (2, cutoff, 1),
            (2, after_cutoff, 0),
            (3, after_cutoff, 1),
            (4, after_cutoff, 1),
            (5, after_cutoff, 1),
        ),
    )
    result_df = discover_jobs()["false_dormancy_check"](spark, data_dir)
    formatted_df = result_df.selectExpr(
        "accountnumber", "string(cutoff)", "string(last_purchase)", "official_tier"
    )
    assert_same_rows(formatted_df, [("1", cutoff, after_cutoff, None)])
