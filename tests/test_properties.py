"""Property-based tests that compare column expressions with plain Python reference implementations."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import booking, create_source_df, ladder, make_purchase_row
from tierwright.domain import Campaign, parse_quarter_end
from tierwright.functions import accounts, campaigns, money
from tierwright.functions.ladder import gap_to_next_tier, assign_tier
from tierwright.operators.settings import with_rungs

property_test_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def batches(element_strategy):
    return st.lists(element_strategy, min_size=30, max_size=60)


@property_test_settings
@given(batches(st.tuples(st.integers(200, 119_000), st.integers(-200, 200))))
def test_campaign_arithmetic_matches_calendar(spark, cases):
    rows = [
        {"currcamp": str(Campaign(index)), "loatoassign": offset}
        for index, offset in cases
    ]
    index = campaigns.index("currcamp")
    shifted_col = campaigns.shift("currcamp", col("loatoassign"))
    result = create_source_df(spark, "worklist", rows).select(
        shifted_col, campaigns.quarter_label(index), campaigns.position(index)
    )
    for row, (shifted_campaign, quarter, position) in zip(rows, result.collect()):
        year, month = map(int, row["currcamp"].split("-"))
        year_offset, month_index = divmod(month - 1 + row["loatoassign"], 12)
        assert shifted_campaign == f"{year + year_offset:04d}-{month_index + 1:02d}"
        assert (quarter, position) == (
            f"{year:04d}-Q{(month + 2) // 3}",
            (month - 1) % 3 + 1,
        )


@property_test_settings
@given(batches(st.integers(-(10**18) + 1, 10**18 - 1) | st.integers(-1200, 1200)))
def test_audit_note_uses_shortest_format_and_round_trips(spark, cents):
    amounts = [Decimal(value).scaleb(-2) for value in [*cents, 0, 1000, 50, -50, 5]]
    note_col = money.format_audit_note("awardsales")
    sales_df = create_source_df(
        spark, "campaign_sales", [booking(1, "", amount) for amount in amounts]
    )
    for amount, (text, parsed_amount) in zip(
        amounts, sales_df.select(note_col, money.noted_amount(note_col)).collect()
    ):
        digits = f"{abs(amount):f}".strip("0").rstrip(".") or "0"
        assert (text, parsed_amount) == (f"AWS: {'-' * (amount < 0)}{digits}", amount)


@property_test_settings
@given(st.lists(st.none() | st.integers(-2, 20), min_size=1, max_size=7))
def test_tier_and_gap_for_arbitrary_thresholds(spark, thresholds):
    sales_df = create_source_df(
        spark, "campaign_sales", [booking(1, "", amount) for amount in range(-3, 23)]
    )
    joined_df = with_rungs(
        sales_df,
        create_source_df(spark, "tier_ladder", ladder(*thresholds, cycles=[1])),
        lit(1),
    )
    tier_thresholds = {
        tier: threshold
        for tier, threshold in enumerate(thresholds, 1)
        if threshold is not None
    }
    for amount, tier, gap in joined_df.select(
        "awardsales", assign_tier("awardsales"), gap_to_next_tier("awardsales")
    ).collect():
        assert tier == max(
            (
                candidate
                for candidate, threshold in tier_thresholds.items()
                if threshold <= max(amount, 0)
            ),
            default=None,
        )
        assert gap == min(
            (
                threshold - amount
                for threshold in tier_thresholds.values()
                if threshold > max(amount, 0)
            ),
            default=None,
        )


def test_account_is_dormant_iff_purchase_is_at_or_before_cutoff(spark):
    offsets = [
        timedelta(days, seconds)
        for days in (-1, 0, 1)
        for seconds in (0, 0.999999, 1, 1.000001, 2, 86399)
    ]
    invoices_df = create_source_df(
        spark,
        "invoices",
        [
            make_purchase_row(1, 1, datetime(2022, 10, 17) + offset)
            for offset in offsets
        ],
    )
    run_date = date(2023, 1, 15)
    invoice_date = col("invoicedate")
    limit_days = lit(90)
    result = invoices_df.select(
        accounts.dormant_from(invoice_date, limit_days) <= lit(run_date),
        invoice_date <= accounts.inactivity_cutoff(run_date, limit_days),
    )
    assert result.collect() == [
        (offset <= timedelta(seconds=1),) * 2 for offset in offsets
    ]


@pytest.mark.parametrize(
    "text",
    [
        "2022-13",
        "2022-00",
        "202211",
        "2022-11 ",
        "2022-11\n",
        "٢٠٢٢-11",
        "\x02",
        "",
        None,
    ],
)
def test_campaign_parse_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="not a campaign"):
        Campaign.parse(text)


def test_parse_quarter_end_requires_last_campaign_of_quarter():
    assert parse_quarter_end("2022-09").quarter == 3
    with pytest.raises(ValueError, match="last campaign of a quarter"):
        parse_quarter_end("2022-08")
