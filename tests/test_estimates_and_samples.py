"""Test approximation, sampling and optimization jobs against their error bounds or a brute-force search."""

import json
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.builders import create_source_df, make_tier_history_rows, write_source_tables
from tests.support import assert_same_rows, run_sql
from tierwright.domain import Campaign
from tierwright.plans.audits.jobs import review_audit_sample, source_integrity_audit
from tierwright.plans.sales import jobs as sales
from tierwright.plans.statements import load_sql_statement
from tierwright.plans.tiers.jobs import ladder_optimization
from tierwright.reports import audits
from tierwright.reports.planning import PLANNED_MIX
from tierwright.sources.outputs import FINDINGS
from tierwright.sources.store import Store

PURCHASES_SQL = f"(FROM ({load_sql_statement('attributed_invoices')}) WHERE invoicetype = 1 AND invoiceamount > 0)"


@pytest.fixture(params=["messy", "large"])
def data_dir(request, messy_dir, sample_root):
    return messy_dir if request.param == "messy" else str(sample_root / "sf0.1")


def test_approx_distinct_buyer_counts_are_within_three_percent(spark, data_dir):
    exact_sql = f"""
        SELECT dataset, span, count(DISTINCT accountnumber)
        FROM (SELECT *, unnest([campaign, period, 'all']) AS span FROM {PURCHASES_SQL}) GROUP BY ALL
    """
    exact_counts = {
        (market, period): buyer_count
        for market, period, buyer_count in run_sql(data_dir, exact_sql).rows
    }
    estimates = {
        row[:2]: row.account_estimate
        for row in sales.approx_active_accounts(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_incremental_run_reuses_stored_sketches_for_purged_invoices(
    spark, messy_dir, messy_rows, tmp_path
):
    full_run_df = sales.approx_active_accounts(
        spark, messy_dir, out_dir=str(tmp_path / "out")
    )
    recent_invoices = [
        row
        for row in messy_rows["invoices"]
        if (row["purpose"] or "") >= "2022-11" or row["invoice_id"] < 99
    ]
    recent_dir = write_source_tables(tmp_path / "in", invoices=recent_invoices)
    assert_same_rows(
        sales.approx_active_accounts(
            spark, recent_dir, "2022-11", str(tmp_path / "out")
        ),
        full_run_df,
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT dataset, campaign, list(invoiceamount)
        FROM invoices JOIN ({load_sql_statement("valid_campaigns")}) ON campaign = purpose
        WHERE invoicetype = 1 AND invoiceamount > 0 GROUP BY ALL
    """
    groups = run_sql(data_dir, exact_sql).rows
    amounts = {(market, campaign): values for market, campaign, values in groups}
    rows = sales.approx_purchase_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, p) for key in amounts for p in (25, 50, 75, 90, 99)
    )
    for market, campaign, percentile, count, amount in rows:
        values, quantile = amounts[market, campaign], percentile / 100
        assert count == len(values) and amount in values
        assert sum(value < amount for value in values) <= (quantile + 0.001) * count + 1
        assert (
            sum(value <= amount for value in values) >= (quantile - 0.001) * count - 1
        )


@pytest.mark.parametrize("share", [0.002, 0.02])
def test_heavy_hitters_include_all_frequent_accounts_and_exclude_infrequent_ones(
    spark, data_dir, share
):
    exact_sql = """
        SELECT dataset, ltrim(invoiceaccount, ' ') AS number, count(*), sum(count(*)) OVER (PARTITION BY dataset)
        FROM invoices WHERE number <> '' GROUP BY dataset, number
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in sales.approx_heavy_accounts(spark, data_dir, share).collect()
    }
    assert heavy_hitters
    for market, account_number, invoice_count, market_total in run_sql(
        data_dir, exact_sql
    ).rows:
        if reported_counts := heavy_hitters.pop((market, account_number), None):
            assert invoice_count >= share / 2 * market_total
            assert reported_counts == (
                pytest.approx(invoice_count, abs=share / 5 * market_total),
                market_total,
            )
        else:
            assert invoice_count < share * market_total
    assert not heavy_hitters


def test_audit_sample_has_exact_stratum_sizes_and_weights(spark, data_dir):
    population_sql = f"SELECT * EXCLUDE (campaign) FROM ({load_sql_statement('recorded_tiers')}) WHERE campaign = '2022-09'"
    population = run_sql(data_dir, population_sql).rows
    stratum_sizes = Counter((market, tier) for market, _, tier, _ in population)
    sample = review_audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample) and {row[:4] for row in sample} <= set(
        population
    )
    assert Counter((row.dataset, row.tier) for row in sample) == {
        stratum: min(n, 25) for stratum, n in stratum_sizes.items()
    }
    for row in sample:
        size = stratum_sizes[row.dataset, row.tier]
        assert (row.stratum_size, row.weight) == (size, size / min(size, 25))


def test_audit_sample_is_uniform_and_independent_of_partitioning(spark):
    history_df = create_source_df(
        spark,
        "kpi_history",
        [
            row
            for n in range(4000)
            for row in make_tier_history_rows(n, {"2022-09": None})
        ],
    )

    def sample_accounts(df, seed):
        sample_df = audits.review_audit_sample(df, Campaign.parse("2022-09"), 800, seed)
        return {int(row.accountnumber) for row in sample_df.collect()}

    sample = sample_accounts(history_df, seed=0)
    assert sample == sample_accounts(history_df.repartition(5), seed=0)
    assert all(
        160 < count < 240
        for count in Counter(
            account_number // 1000 for account_number in sample
        ).values()
    )
    assert 120 < len(sample & sample_accounts(history_df, seed=1)) < 200


def test_proposed_thresholds_minimize_demotions_within_planned_mix(spark, data_dir):
    seller_tiers_sql = f"""
        SELECT dataset, amount, official, coalesce(tier, 0)
        FROM ({load_sql_statement("ladder_floor")}) LEFT JOIN ({load_sql_statement("stored_values")}) USING (dataset, accountnumber)
        WHERE period = '2022-Q3' AND amount > 0
    """
    sellers_by_market = defaultdict(list)
    for market, *seller in run_sql(data_dir, seller_tiers_sql).rows:
        sellers_by_market[market].append(seller)
    proposals = sorted(
        ladder_optimization(spark, data_dir).collect(), key=lambda row: row[:2]
    )
    assert [row[:2] for row in proposals] == [
        (market, tier) for market in sorted(sellers_by_market) for tier in PLANNED_MIX
    ]

    for row, next_row in zip(proposals, [*proposals[1:], None]):
        sellers = sellers_by_market[row.dataset]
        target_count = Fraction(PLANNED_MIX[row.tier] * len(sellers), 100)
        qualifying_counts = {
            amount: n
            for n, amount in enumerate(
                sorted((seller[0] for seller in sellers), reverse=True), 1
            )
        }
        tier_members = [
            (amount, computed_tier)
            for amount, official_tier, computed_tier in sellers
            if official_tier == row.tier
        ]
        feasible_thresholds = [
            threshold
            for threshold, n in qualifying_counts.items()
            if abs(n - target_count) <= target_count / 10
        ]
        assert (
            row.meets_plan
            == bool(feasible_thresholds)
            == (row.proposed_threshold in feasible_thresholds)
        )
        if feasible_thresholds:
            assert row.proposed_demotions == min(
                sum(amount < threshold for amount, _ in tier_members)
                for threshold in feasible_thresholds
            )
        assert row.proposed_share == pytest.approx(
            qualifying_counts[row.proposed_threshold] / len(sellers)
        )
        assert row.current_demotions == sum(
            computed_tier < row.tier for _, computed_tier in tier_members
        )
        if next_row and next_row.dataset == row.dataset:
            assert next_row.proposed_threshold >= row.proposed_threshold


def test_findings_include_failing_source_rows(spark, messy_dir, tmp_path):
    source_integrity_audit(spark, messy_dir, out_dir=str(tmp_path))
    orphans = (
        Store(spark, str(tmp_path))
        .read(FINDINGS)
        .filter("check_name = 'invoice_orphan'")
        .collect()
    )
    expected_sql = """
        SELECT 'invoices', invoice_id FROM invoices i
        ANTI JOIN accounts a ON a.dataset = i.dataset AND ltrim(accountnumber, ' ') = ltrim(invoiceaccount, ' ')
    """
    actual = [
        (row.source_table, json.loads(row.source_row)["invoice_id"]) for row in orphans
    ]
    assert_same_rows(actual, run_sql(messy_dir, expected_sql).rows)
