"""Tests for the review KPIs against manually calculated expected values."""

from dataclasses import dataclass, field
from decimal import Decimal

import pytest

from tests.builders import (
    NO_CAMPAIGN,
    booking,
    create_source_df,
    ladder,
    padded,
    make_tier_history_rows,
    make_snapshot_rows,
)
from tests.support import (
    NO_ROW,
    assert_same_rows,
    collect_by_account,
    key_by_account_number,
)
from tierwright.domain import REVIEW_KPIS, Campaign, Kpi
from tierwright.operators import review
from tierwright.operators.population import normalize_accounts

QUARTER_END = Campaign.parse("2022-06")
MID_QUARTER = Campaign.parse("2022-05")
REMOVED = {"removalreason": 1}


@dataclass
class ReviewCase:
    """One account's test case: active, established and in Q2, unless overridden by `kpis` or `account`."""

    expected: object
    kpis: dict = field(default_factory=dict)
    account: dict = field(default_factory=dict)
    sales: dict = field(default_factory=dict)
    tiers: dict = field(default_factory=dict)


class MarketFixture:
    def __init__(self, spark, cases):
        account_rows = []
        snapshot_rows = []
        history_rows = []
        sales_rows = []
        for n, case in enumerate(cases):
            account_defaults = {
                "accountnumber": padded(n),
                "loatoassign": 9,
                "removalreason": 0,
                "reappcamp": NO_CAMPAIGN,
            }
            account_rows.append(account_defaults | case.account)
            kpis = {"current_cycle": 2, "previous_cycle": 1} | case.kpis
            snapshot_rows += make_snapshot_rows(
                n,
                **{name: value for name, value in kpis.items() if value is not NO_ROW},
            )
            sales_rows += [
                booking(n, campaign, amount) for campaign, amount in case.sales.items()
            ]
            history_rows += [
                row | {"kpi_log": f"tier of {row['campaign']}"}
                for row in make_tier_history_rows(n, case.tiers)
            ]
            april_row = {
                "accountnumber": str(n),
                "campaign": "2022-04",
                "kpi_log": "sales of 2022-04",
            }
            history_rows.append(april_row | {"kpi_cd": Kpi.QUALIFIED_SALES.value})
        self.accounts = normalize_accounts(
            create_source_df(spark, "accounts", account_rows)
        )
        worklist_rows = [
            account | {"currcamp": "2022-06", "lastcampend": "2022-05"}
            for account in account_rows
        ]
        self.worklist = create_source_df(spark, "worklist", worklist_rows)
        self.kpis = create_source_df(
            spark, "kpi_snapshot", snapshot_rows
        ), create_source_df(spark, "kpi_history", history_rows)
        self.sales = create_source_df(spark, "campaign_sales", sales_rows)
        self.ladder = create_source_df(
            spark,
            "tier_ladder",
            ladder(0, 250, 1000, cycles=[1]) + ladder(0, 5, 10, cycles=[2]),
        )
        self.expected = key_by_account_number([case.expected for case in cases])


QUALIFIED_SALES = {
    QUARTER_END: [
        ReviewCase(
            (Decimal("300.5"), "AWS: 300.5"),
            sales={"2022-03": 99, "2022-04": 300, "2022-06": "0.5", "2022-07": 99},
        ),
        ReviewCase((Decimal("-0.5"), "AWS: -.5"), sales={"2022-05": "-0.5"}),
        ReviewCase((0, None), {"current_cycle": 9}, sales={"2022-06": 500}),
        ReviewCase((7, "AWS: 7"), {"current_cycle": None}, sales={"2022-06": 7}),
        ReviewCase(NO_ROW, {"current_cycle": NO_ROW}, sales={"2022-06": 7}),
        ReviewCase((0, "AWS: 0"), account=REMOVED),
        ReviewCase(NO_ROW, {"qualified_sales": 0}, REMOVED),
    ],
    MID_QUARTER: [
        ReviewCase((0, "AWS: 0"), account={"loatoassign": 3}),
        ReviewCase(NO_ROW, {"qualified_sales": 80}, REMOVED),
        ReviewCase(
            (80, "sales of 2022-04"),
            {"qualified_sales": 80},
            REMOVED,
            sales={"2022-05": None},
        ),
    ],
}

OFFICIAL_TIER = {
    QUARTER_END: [
        ReviewCase((2, "AWS: 300.5"), {"qualified_sales": "300.5", "official_tier": 3}),
        ReviewCase((3, "AWS: 300"), {"qualified_sales": 300, "previous_cycle": None}),
        ReviewCase((None, "AWS: 0"), {"official_tier": 3}),
        ReviewCase((1, None), {"current_cycle": 9, "qualified_sales": 5000}),
        ReviewCase(NO_ROW, {"qualified_sales": 300}, REMOVED),
        ReviewCase(
            (2, "AWS: 300"), {"qualified_sales": 300, "official_tier": 1}, REMOVED
        ),
        ReviewCase(
            NO_ROW,
            {"current_cycle": NO_ROW, "previous_cycle": NO_ROW, "first_time_tier": 2},
        ),
    ],
    MID_QUARTER: [
        ReviewCase((3, None), {"official_tier": 3}, tiers={"2022-03": 3}),
        ReviewCase((3, "tier of 2022-04"), {"official_tier": 3}, tiers={"2022-04": 3}),
    ],
}

TIER_3_KPIS = {"official_tier": 3}
FIRST_TIME_TIER_CASES = {
    QUARTER_END: [
        ReviewCase(3, TIER_3_KPIS, tiers={"2022-03": 2, "2022-06": 3}),
        ReviewCase(None, TIER_3_KPIS | {"first_time_tier": 3}, tiers={"2021-09": 3}),
        ReviewCase(3, TIER_3_KPIS, tiers={"2021-02": 4}),
        ReviewCase(NO_ROW, TIER_3_KPIS, tiers={"2021-03": 4}),
        ReviewCase(3, TIER_3_KPIS, {"reappcamp": "2022-01"}, tiers={"2021-09": 4}),
        ReviewCase(3, TIER_3_KPIS, {"reappcamp": None}, tiers={"2021-09": 4}),
        ReviewCase(NO_ROW, TIER_3_KPIS | {"previous_cycle": NO_ROW}),
        ReviewCase(None, TIER_3_KPIS | {"current_cycle": None, "first_time_tier": 2}),
    ],
    MID_QUARTER: [
        ReviewCase(3, TIER_3_KPIS | {"previous_cycle": 7}, tiers={"2021-09": 4}),
        ReviewCase(NO_ROW, TIER_3_KPIS | {"first_time_tier": 2}),
        ReviewCase(None, TIER_3_KPIS | {"current_cycle": 9, "first_time_tier": 2}),
        ReviewCase(
            NO_ROW,
            TIER_3_KPIS
            | {"current_cycle": None, "previous_cycle": 7, "first_time_tier": 2},
        ),
    ],
}

parametrize_closing_campaigns = pytest.mark.parametrize(
    "campaign", [QUARTER_END, MID_QUARTER], ids=str
)


@parametrize_closing_campaigns
def test_qualified_sales(spark, campaign):
    market = MarketFixture(spark, QUALIFIED_SALES[campaign])
    result_df = review.qualified_sales_close(
        market.accounts, *market.kpis, market.sales, campaign
    )
    assert collect_by_account(result_df, "kpi_value", "kpi_log") == market.expected


@parametrize_closing_campaigns
def test_official_tier(spark, campaign):
    market = MarketFixture(spark, OFFICIAL_TIER[campaign])
    result_df = review.tier_close(
        market.accounts, *market.kpis, market.ladder, campaign
    )
    assert collect_by_account(result_df, "kpi_value", "kpi_log") == market.expected


@parametrize_closing_campaigns
def test_first_time_tier(spark, campaign):
    market = MarketFixture(spark, FIRST_TIME_TIER_CASES[campaign])
    result_df = review.first_time_tier_close(market.accounts, *market.kpis, campaign)
    assert collect_by_account(result_df, "kpi_value") == market.expected


def test_downstream_rules_use_only_emitted_upstream_results(spark):
    market = MarketFixture(
        spark,
        [
            ReviewCase(None, sales={"2022-06": 300}),
            ReviewCase(None, account=REMOVED, sales={"2022-06": 300}),
        ],
    )
    result_df = review.close_campaign(
        market.accounts, *market.kpis, market.sales, market.ladder, QUARTER_END
    )
    # The removed account had no tier, so its new tier is not recorded and cannot count as a first-time tier.
    assert_same_rows(
        result_df.select("accountnumber", "kpi_cd", "kpi_value"),
        [
            ("0", "QLFD_SLS_AMT", 300),
            ("0", "SEGMENT", 2),
            ("0", "FT_SGMT_LVL_CD", 2),
            ("1", "QLFD_SLS_AMT", 300),
        ],
    )


BETWEEN_CLOSES_CASES = [
    ReviewCase(None, TIER_3_KPIS | {"current_cycle": 9, "first_time_tier": 3}),
    ReviewCase(NO_ROW, TIER_3_KPIS | {"current_cycle": 5}),
    ReviewCase(3, TIER_3_KPIS, tiers={"2022-03": 2, "2022-05": 3}),
    ReviewCase(NO_ROW, TIER_3_KPIS | {"first_time_tier": 2}, tiers={"2022-04": 3}),
]


def test_resets_apply_only_to_newcomers(spark):
    market = MarketFixture(spark, BETWEEN_CLOSES_CASES)
    result_df = review.reset_newcomers(market.worklist, market.kpis[0], *REVIEW_KPIS)
    expected_resets = [
        (account_number, *reset)
        for account_number in "01"
        for reset in (("QLFD_SLS_AMT", 0), ("SEGMENT", 1))
    ]
    assert_same_rows(
        result_df.select("accountnumber", "kpi_cd", "kpi_value"),
        [*expected_resets, ("0", "FT_SGMT_LVL_CD", None)],
    )


def test_manually_set_tier_can_be_first_time_tier(spark):
    market = MarketFixture(spark, BETWEEN_CLOSES_CASES)
    assert (
        collect_by_account(
            review.first_time_tier_manual(market.worklist, *market.kpis), "kpi_value"
        )
        == market.expected
    )
