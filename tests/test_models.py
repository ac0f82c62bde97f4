"""Tests that evaluate the models on held-out outcomes against simple baselines."""

from collections import Counter, defaultdict
from contextlib import nullcontext
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    booking,
    delivery,
    create_source_df,
    ladder,
    padded,
    make_purchase_row,
    write_source_tables,
)
from tests.support import as_if_huge, assert_same_rows, run_sql, stages_run
from tierwright import defaults
from tierwright.domain import Campaign
from tierwright.models import lapse, recommendations, sales_outlook
from tierwright.models.fitting import with_predicted_probability
from tierwright.operators.orders import accepted, current_versions
from tierwright.plans.inputs import read_accepted_orders
from tierwright.plans.learning import jobs
from tierwright.plans.statements import load_sql_statement
from tierwright.sources.tables import read_tables

PURCHASES_SQL = f"({load_sql_statement('dated_purchases')})"
MONTHLY_SALES_SQL = f"({load_sql_statement('monthly_sales')})"

# Reference SQL for the non-prediction columns returned by each model job.
FEATURE_SQL = {
    jobs.lapse_prediction: f"""
        SELECT dataset, accountnumber, min(ago) FILTER (ago > 0) AS days_idle, count(*) FILTER (ago <= 0) = 0 AS lapsed
        FROM (SELECT *, DATE '2022-10-01' - invoicedate::DATE AS ago FROM {PURCHASES_SQL})
        WHERE ago BETWEEN -89 AND 90 GROUP BY ALL HAVING days_idle IS NOT NULL
    """,
    jobs.quarter_sales_forecast: f"""
        SELECT dataset, accountnumber, greatest(sum(amount) FILTER (period = '2022-Q2'), 0) AS previous_sales,
               greatest(sum(amount) FILTER (period = '2022-Q3'), 0) AS actual_sales
        FROM {MONTHLY_SALES_SQL} GROUP BY ALL HAVING bool_or(period = '2022-Q2')
    """,
    jobs.newcomer_tier_prediction: f"""
        WITH newcomers AS (
            SELECT dataset, accountnumber, min(campaign) AS start_campaign, arg_min(amount, n) AS first_sales,
                   arg_min(month, n) + 4 AS cycle_id, sum(amount) AS sales
            FROM (FROM {MONTHLY_SALES_SQL} QUALIFY n < 3 + min(n) OVER (PARTITION BY dataset, accountnumber))
            GROUP BY ALL HAVING start_campaign BETWEEN '2022-06' AND '2022-09'
        )
        SELECT dataset, accountnumber, start_campaign, first_sales,
               bool_or(tier >= 3 AND threshold <= greatest(sales, 0)) IS TRUE AS reached
        FROM newcomers LEFT JOIN ({load_sql_statement("rungs")}) USING (dataset, cycle_id) GROUP BY ALL
    """,
    jobs.account_clusters: f"""
        SELECT dataset, accountnumber, DATE '2023-01-01' - max(invoicedate)::DATE AS days_idle,
               count(*) AS purchase_count, sum(invoiceamount) AS amount
        FROM {PURCHASES_SQL} WHERE year(invoicedate) = 2022 GROUP BY ALL
    """,
    jobs.invoice_anomaly_scores: f"""
        WITH journal AS (
            SELECT *, sum(awardsales) OVER (PARTITION BY dataset, accountnumber, period) AS sales, quarter AS cycle_id
            FROM (SELECT DISTINCT * FROM ({load_sql_statement("attributed_invoices")}))
        )
        SELECT invoice_id, dataset, accountnumber, campaign, invoiceamount,
               (max(tier) FILTER (threshold <= greatest(sales, 0))
                > coalesce(max(tier) FILTER (threshold <= greatest(sales - coalesce(awardsales, 0), 0)), 0)
               ) IS TRUE AS decides_tier
        FROM journal LEFT JOIN ({load_sql_statement("rungs")}) USING (dataset, cycle_id)
        WHERE invoicetype = 1 AND invoiceamount > 0 GROUP BY ALL
    """,
}


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module", params=["invented", "sample"])
def sales_dir(request, large_dir, tmp_path_factory):
    """Return a directory of sample or synthetic tables with learnable purchase patterns.

    Each synthetic account has its own purchase frequency, typical amount and active period, in one of two currencies.
    """
    if request.param == "sample":
        return large_dir
    rng = Random(0)
    invoice_rows = []
    sales_rows = []
    exchange_rates = {"M1": 1, "M2": 8}
    for account in range(2000):
        market, mean_interval_days, base_amount = (
            rng.choice(list(exchange_rates)),
            rng.uniform(5, 70),
            rng.lognormvariate(4, 0.7),
        )
        day = rng.uniform(0, 740)
        last_day = min(day + rng.expovariate(1 / 300), 745)
        while day < last_day:
            amount = (
                f"{base_amount * exchange_rates[market] * rng.uniform(0.5, 1.5):.2f}"
            )
            invoice_date = datetime(2021, 1, 1) + timedelta(day)
            invoice_rows.append(
                make_purchase_row(
                    len(invoice_rows), account, invoice_date, amount, dataset=market
                )
            )
            sales_rows.append(
                booking(account, f"{invoice_date:%Y-%m}", amount) | {"dataset": market}
            )
            day += rng.expovariate(1 / mean_interval_days)
    threshold_rows = [
        row | {"dataset": market}
        for market, rate in exchange_rates.items()
        for row in ladder(0, 100 * rate, 250 * rate)
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("habits"),
        invoices=invoice_rows,
        campaign_sales=sales_rows,
        tier_ladder=threshold_rows,
    )


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.astype(float).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_beats_baseline(
    baseline_scores: pd.Series, labels: pd.Series, scores: pd.Series
) -> None:
    assert scores.between(0, 1).all()
    assert (
        compute_roc_auc(labels, scores)
        > compute_roc_auc(labels, baseline_scores) + 0.02
    )
    assert ((scores - labels) ** 2).mean() < 0.85 * labels.var(ddof=0)


@pytest.mark.parametrize("planning", [nullcontext, as_if_huge])
@pytest.mark.parametrize("job", FEATURE_SQL)
def test_every_candidate_gets_a_prediction_on_messy_data(
    spark, messy_dir, job, planning
):
    with planning(spark):
        result = job(spark, messy_dir)
        expected = run_sql(messy_dir, FEATURE_SQL[job])
    (prediction_col,) = {"score", "forecast_sales", "cluster_id"} & set(result.columns)
    valid_df = result.where(f"{prediction_col} >= 0 AND NOT isnan({prediction_col})")
    assert_same_rows(valid_df.select(*expected.columns), expected.rows)


def test_lapse_scores_beat_days_idle_baseline(spark, sales_dir):
    result = to_pandas(jobs.lapse_prediction(spark, sales_dir))
    assert_beats_baseline(result.days_idle, result.lapsed, result.score)


def test_newcomer_scores_beat_first_sales_baseline(spark, sales_dir):
    result = to_pandas(jobs.newcomer_tier_prediction(spark, sales_dir))
    assert_beats_baseline(result.first_sales, result.reached, result.score)


def test_forecast_beats_previous_quarter_baseline(spark, sales_dir):
    result = to_pandas(jobs.quarter_sales_forecast(spark, sales_dir))
    forecast, previous, actual = (
        np.log1p(result[f"{prefix}_sales"].astype(float))
        for prefix in ("forecast", "previous", "actual")
    )
    assert np.linalg.norm(forecast - actual) < 0.92 * np.linalg.norm(previous - actual)


def test_clusters_are_compact_and_converged(spark, sales_dir):
    result = to_pandas(jobs.account_clusters(spark, sales_dir))
    log_features = np.log1p(
        result[["days_idle", "purchase_count", "amount"]].astype(float)
    )
    scaled_features = log_features.groupby(result.dataset).transform(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = scaled_features.groupby(result.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.amount.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() > 0.98
    assert (
        squared_distances[result.index, result.cluster_id].sum()
        < 0.3 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("examples", "features", "outcome", "chances"),
    [
        (0, "array(1, id)", "true", [0.5, 0.5]),
        (10, "array(1, id % 2)", "id IN (0, 1, 3, 5, 7)", [0.2, 0.8]),
        (2, "array(id, 1 - id, 2 * id)", "id = 1", [0, 1]),
        (100, "array(1, id)", "false", [0, 0]),
        (100, "array(1, 7)", "id < 10", [0.1, 0.1]),
        (100, "array(1, id % 2)", "id % 2 = 1", [0, 1]),
    ],
)
def test_predicted_probability_is_constant_only_without_training_signal(
    spark, examples, features, outcome, chances
):
    def create_labeled_df(num_rows):
        return spark.range(num_rows).selectExpr(
            f"CAST({features} AS array<double>) AS features", f"{outcome} AS outcome"
        )

    scored_df = with_predicted_probability(
        create_labeled_df(2), create_labeled_df(examples), "outcome", "chance"
    )
    assert [row.chance for row in scored_df.collect()] == pytest.approx(
        chances, abs=0.01
    )


def test_data_after_cutoff_does_not_leak_into_predictions(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    invoices_df, sales_df, thresholds_df = read_tables(
        spark, data_dir, "invoices", "campaign_sales", "tier_ladder"
    )
    june = Campaign.parse("2022-06")

    def collect_predictions(invoices_df, sales_df):
        results = (
            lapse.lapse_scores(invoices_df, defaults.LAPSE_CUTOFF, 90),
            sales_outlook.predict_newcomer_tier_probability(
                sales_df, thresholds_df, june, june, 3
            ),
            sales_outlook.quarter_forecast(
                sales_df, thresholds_df, june
            ).withColumnRenamed("forecast_sales", "score"),
        )
        return {
            (n, *row[:2]): float(row.score)
            for n, result in enumerate(results)
            for row in result.collect()
        }

    expected = collect_predictions(
        invoices_df.where("date(invoicedate) < '2022-10-01'"),
        sales_df.where("campaign <= '2022-06'"),
    )
    assert collect_predictions(invoices_df, sales_df) == pytest.approx(
        expected, abs=1e-9
    )


def test_anomaly_scores_rank_injected_anomalies_first(spark, tmp_path):
    rng, start_date = Random(0), datetime(2022, 7, 1)
    # Account 0 buys in bulk, so its large invoices are not anomalies.
    normal_rows = [
        make_purchase_row(
            n,
            n % 20,
            start_date + timedelta(hours=5 * n),
            round(rng.uniform(20, 40) * (1 if n % 20 else 30), 2),
        )
        for n in range(400)
    ]
    anomalous_rows = [
        make_purchase_row(1001, 1, "2022-08-01", 3000, awardsales=30),
        make_purchase_row(1002, 2, "2022-08-01", "0.30"),
        make_purchase_row(1003, 3, "2022-08-01", 30, awardsales=60),
        make_purchase_row(1004, 4, "2022-09-29", 90),
    ]
    next_tier_threshold = round(
        sum(row["awardsales"] for row in normal_rows[4::20]) + 80
    )
    data_dir = write_source_tables(
        tmp_path,
        invoices=normal_rows + anomalous_rows * 2,
        accounts=[{"accountnumber": padded(n)} for n in range(20)],
        campaign_calendar=[{"campnumber": "2022-09", "enddate": "2022-09-30"}],
        tier_ladder=ladder(0, next_tier_threshold),
    )
    ranked_rows = (
        jobs.invoice_anomaly_scores(spark, data_dir)
        .orderBy("score", ascending=False)
        .collect()
    )
    expected_reasons = {
        1001: "outsized",
        1002: "undersized",
        1003: "award_above_amount",
        1004: "bought_tier",
    }
    assert {row.invoice_id: row.reason for row in ranked_rows[:4]} == expected_reasons
    assert len(ranked_rows) == 404 and not any(row.reason for row in ranked_rows[4:])


def test_last_minute_purchase_detection_uses_mail_plan_close_date(spark, tmp_path):
    rng = Random(0)
    end_date = datetime(2022, 9, 30)
    invoice_rows = []
    # Account -> (mail plan delay, offset of its one large purchase from the calendar end date), both in days.
    cases = {1: (0, -1), 2: (21, 20), 3: (21, -1), 4: (21, 48)}
    for account, (delay, purchase_offset) in cases.items():
        for offset in range(-60, 40):
            campaign = "2022-09" if offset <= delay else "2022-10"
            invoice_date = end_date + timedelta(days=offset)
            amount = round(rng.uniform(20, 40), 2)
            invoice_rows.append(
                make_purchase_row(
                    len(invoice_rows) + 10,
                    account,
                    invoice_date,
                    amount,
                    purpose=campaign,
                    awardsales=0,
                )
            )
        invoice_rows.append(
            make_purchase_row(
                account,
                account,
                end_date + timedelta(days=purchase_offset),
                50,
                purpose="2022-09",
            )
        )
    data_dir = write_source_tables(
        tmp_path,
        invoices=invoice_rows,
        accounts=[
            {"accountnumber": padded(n), "grouplevel": 1, "groupcode": "AD"[n > 1]}
            for n in cases
        ],
        org_units=[
            {"unitlevel": 1, "levelcode": plan, "mailplan": plan} for plan in "AD"
        ],
        campaign_calendar=[{"campnumber": "2022-09", "enddate": "2022-09-30"}],
        tier_ladder=ladder(0, 45),
    )
    result = jobs.invoice_anomaly_scores(spark, data_dir).where("invoice_id < 10")
    expected = [
        (1, 1, "bought_tier"),
        (2, 1, "bought_tier"),
        (3, 22, None),
        (4, -27, None),
    ]
    assert_same_rows(result.select("invoice_id", "days_to_close", "reason"), expected)


def split_items_at_cutoff(spark, data_dir):
    """Return two mappings of customer to items: those ordered before the cutoff, and those on or after it."""
    fields = {
        "customer": col("detail.customer.id"),
        "skus": col("detail.line_items.sku"),
    }
    items_by_period = defaultdict(set), defaultdict(set)
    for order in current_versions(
        read_accepted_orders(spark, data_dir), **fields
    ).collect():
        if order.customer is not None and (
            items := set(filter(None, order.skus or []))
        ):
            items_by_period[order.sent_at >= defaults.RECOMMENDATION_CUTOFF][
                order.marketCode, order.customer
            ] |= items
    return items_by_period


def collect_validated_recommendations(result, purchases) -> dict:
    """Return recommendations by customer, asserting each list is complete and has only distinct, unpurchased items."""
    catalogue = set().union(*purchases.values())
    recommended_items = {customer: [] for customer in purchases}
    for market, customer, rank, item in sorted(result.collect()):
        recommended_items[market, customer].append(item)
        assert rank == len(recommended_items[market, customer])
    for customer, items in recommended_items.items():
        unpurchased_items = catalogue - purchases[customer]
        assert set(items) <= unpurchased_items and len(set(items)) == len(items) == min(
            5, len(unpurchased_items)
        )
    return recommended_items


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    purchases, holdout_purchases = split_items_at_cutoff(spark, large_dir)
    recommended_items = collect_validated_recommendations(
        jobs.item_recommendations(spark, large_dir), purchases
    )
    buyer_counts = Counter(item for items in purchases.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_items = {
        customer: [item for item in popular_items if item not in basket][:5]
        for customer, basket in purchases.items()
    }

    def count_hits(items_by_customer):
        return sum(
            not holdout_purchases[customer].isdisjoint(items)
            for customer, items in items_by_customer.items()
        )

    assert count_hits(recommended_items) > 1.8 * count_hits(baseline_items)


def test_recommends_remaining_items_when_most_of_catalogue_is_purchased(
    spark, messy_dir
):
    orders_df = read_accepted_orders(spark, messy_dir)
    with as_if_huge(spark):
        result = recommendations.recommend_items(
            orders_df, defaults.RECOMMENDATION_CUTOFF, 5
        )
    collect_validated_recommendations(
        result, split_items_at_cutoff(spark, messy_dir)[0]
    )
    assert_same_rows(
        result,
        recommendations.recommend_items(orders_df, defaults.RECOMMENDATION_CUTOFF, 5),
    )


def test_recommends_missing_item_in_product_range_ignoring_orders_after_cutoff(spark):
    def make_order_row(order_id, customer, items, sent_at):
        lines = [{"sku": sku} for sku in items]
        return delivery(
            order_id,
            {"id": order_id, "customer": {"id": customer}, "line_items": lines},
            sent_at,
        )

    missing_items = {n: f"{'abc'[n % 3]}{n % 4}" for n in range(120)}
    train_rows = [
        make_order_row(n, n, {f"{item[0]}{k}" for k in range(4)} - {item}, "2022-11-01")
        for n, item in missing_items.items()
    ]
    holdout_rows = [
        make_order_row(1000 + n, n, ["novelty"], "2022-12-01") for n in missing_items
    ]
    orders_df = accepted(
        create_source_df(spark, "shop_orders", train_rows + holdout_rows)
    )
    result = recommendations.recommend_items(
        orders_df, defaults.RECOMMENDATION_CUTOFF, 1
    )
    assert {
        int(row.customerAccount): row.itemId for row in result.collect()
    } == missing_items


def test_recommendations_count_all_item_cooccurrences(spark):
    rng = Random(1)
    catalogue = [f"item{n}" for n in range(90)]
    baskets = [
        set(rng.sample(catalogue, size)) for size in [80, 60, 40, 25, 1, *[6] * 30]
    ]
    buyer_counts = Counter(item for basket in baskets for item in basket)
    pair_weights = Counter()
    for basket in baskets:
        pair_weights.update(
            {
                (item, candidate): 10**9 // (len(basket) - 1)
                for item in basket
                for candidate in basket - {item}
            }
        )
    deliveries, expected = [], []
    for n, basket in enumerate(baskets):
        lines, scores = [{"sku": sku} for sku in sorted(basket)], Counter()
        deliveries.append(
            delivery(
                n, {"id": n, "customer": {"id": n}, "line_items": lines}, "2022-11-01"
            )
        )
        for (item, candidate), weight in pair_weights.items():
            if item in basket and candidate not in basket:
                scores[candidate] += weight // buyer_counts[item]
        top_candidates = sorted(
            (-score, candidate) for candidate, score in scores.items()
        )[:5]
        expected += [
            (str(n), rank, candidate)
            for rank, (_, candidate) in enumerate(top_candidates, start=1)
        ]
    orders_df = accepted(create_source_df(spark, "shop_orders", deliveries))
    result = recommendations.recommend_items(
        orders_df, defaults.RECOMMENDATION_CUTOFF, 5
    )
    assert_same_rows(result.select("customerAccount", "place", "itemId"), expected)


def create_orders_df(spark, baskets: list[set[str]]):
    """Create one order per basket, dated before the cutoff, using the list index as the customer ID."""
    lines_by_order = [[{"sku": sku} for sku in sorted(basket)] for basket in baskets]
    details = [
        {"id": n, "customer": {"id": n}, "line_items": lines}
        for n, lines in enumerate(lines_by_order)
    ]
    return accepted(
        create_source_df(
            spark,
            "shop_orders",
            [delivery(n, detail, "2022-11-01") for n, detail in enumerate(details)],
        )
    )


def test_recommendations_avoid_shuffling_every_customer_item_pair(spark):
    rng = Random(2)
    catalogue = [f"item{n}" for n in range(60)]
    orders_df = create_orders_df(
        spark, [set(rng.sample(catalogue, 4)) for _ in range(2000)]
    )
    with as_if_huge(spark), stages_run(spark) as stages:
        assert (
            recommendations.recommend_items(
                orders_df, defaults.RECOMMENDATION_CUTOFF, 5
            ).count()
            == 2000 * 5
        )
    assert (
        0
        < max(stage.shuffleWriteRecords() for stage in stages)
        < 2000 * len(catalogue) / 4
    )


def test_recommendations_and_tie_breaking_are_independent_of_block_size(
    spark, monkeypatch
):
    rng = Random(3)
    catalogue = [f"{letter}{n}" for letter in "aZé😀\uffee" for n in range(6)]
    baskets = [
        set(rng.sample(catalogue, size)) for size in [30, 28, *[1, 2, 3] * 8]
    ] + [{"lone"}, {"x", "y"}, {"x"}]
    orders_df = create_orders_df(spark, baskets)
    single_block_rows = recommendations.recommend_items(
        orders_df, defaults.RECOMMENDATION_CUTOFF, 5
    ).collect()
    monkeypatch.setattr(recommendations, "BLOCK_PURCHASES", 3)
    monkeypatch.setattr(recommendations, "SHELF_PAIRS", 100)
    assert_same_rows(
        recommendations.recommend_items(orders_df, defaults.RECOMMENDATION_CUTOFF, 5),
        single_block_rows,
    )
