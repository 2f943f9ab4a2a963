"""Tests for model scoring coverage, holdout accuracy and temporal data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketloom.models import queries
from marketloom.models.demand import forecast_demand
from tests.comparison import fetch_sql_rows, to_sorted_rows
from tests.odd_data import edge_case_tables, write_tables

PURCHASES_SQL = """(
    SELECT customer_unique_id, order_id, order_purchase_timestamp::DATE AS bought
    FROM keyed_orders JOIN keyed_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND bought IS NOT NULL)"""
# Accuracy is only checked for results with at least this many rows.
MIN_SAMPLE_SIZE = 1_000


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_scores(rows: list[tuple], expected: list[tuple], min_auc: float) -> None:
    """Assert that rows match ``expected`` (label last) plus a probability, and that large samples reach ``min_auc``."""
    assert [row[:-1] for row in rows] == expected
    assert all(0 <= row[-1] <= 1 for row in rows)
    if len(rows) >= MIN_SAMPLE_SIZE:
        assert (
            area_under_curve(*zip(*(row[-2:] for row in rows if row[-2] is not None)))
            >= min_auc
        )


@pytest.mark.parametrize("model", [queries.churn_scores, queries.customer_segments])
def test_scoring_succeeds_after_another_job_observes_metrics(spark, small_data, model):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert model(spark, small_data).collect()


def test_churn(spark, data_dir):
    buyers_sql = f"""
        SELECT customer_unique_id, count(*) FILTER (bought < '2024-07-01') AS prior,
               count(*) FILTER (bought BETWEEN '2024-07-01' AND '2024-12-31') = 0
        FROM {PURCHASES_SQL} GROUP BY ALL HAVING prior > 0"""
    rows = to_sorted_rows(queries.churn_scores(spark, data_dir))
    assert_scores(rows, fetch_sql_rows(buyers_sql, data_dir), 0.75)
    if len(rows) >= MIN_SAMPLE_SIZE:
        assert (
            abs(np.mean([probability - churned for *_, churned, probability in rows]))
            <= 0.1
        )


def test_late_delivery(spark, data_dir):
    orders_sql = """
        SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE FROM keyed_orders
        WHERE order_purchase_timestamp >= '2024-09-01' AND order_estimated_delivery_date IS NOT NULL"""
    assert_scores(
        to_sorted_rows(queries.late_delivery_risk(spark, data_dir)),
        fetch_sql_rows(orders_sql, data_dir),
        0.72,
    )


def test_sentiment(spark, data_dir):
    reviews = fetch_sql_rows(
        """SELECT review_id, review_score <= 2, review_comment_message AS message FROM keyed_order_reviews
           WHERE review_score BETWEEN 1 AND 5 AND review_creation_date >= '2024-09-01' AND message IS NOT NULL""",
        data_dir,
    )
    rows = to_sorted_rows(queries.review_sentiment(spark, data_dir))
    assert_scores(rows, [review[:2] for review in reviews], 0.85)
    scored_messages = {(review[2], row[2]) for review, row in zip(reviews, rows)}
    assert len(scored_messages) == len(dict(scored_messages))


def test_demand(spark, data_dir):
    weekly_sales = fetch_sql_rows(
        """SELECT product_category_name, date_trunc('week', order_purchase_timestamp)::DATE AS monday, count(*)
           FROM keyed_order_items JOIN keyed_orders USING (order_id) JOIN keyed_products USING (product_id)
           WHERE product_category_name IS NOT NULL AND monday IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    weeks = list(pd.date_range("2024-10-07", periods=12, freq="7D").date)
    units, history = {
        (category, week): count for category, week, count in weekly_sales
    }, Counter()
    for category, week, count in weekly_sales:
        history += Counter({category: count * (week < weeks[0])})
    rows = to_sorted_rows(queries.demand_forecast(spark, data_dir))
    actuals = [
        (name, week, units.get((name, week), 0))
        for name in sorted(history)
        for week in weeks
    ]
    assert [row[:3] for row in rows] == actuals
    assert all(0 <= row[3] < math.inf for row in rows)
    if sum(row[2] for row in rows) >= 2 * MIN_SAMPLE_SIZE:
        training_weeks = (weeks[0] - min(week for _, week in units)).days / 7
        baseline_error = sum(
            abs(actual - history[name] / training_weeks) for name, _, actual, _ in rows
        )
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in rows)
            <= 0.9 * baseline_error
        )


def test_forecast_uses_sales_older_than_two_years(spark):
    def run_forecast(week_filter):
        purchase_expr = "timestamp_ntz '2024-10-01 00:00:00' - make_dt_interval(7 * int(id)) AS order_purchase_timestamp"
        orders = (
            spark.range(150)
            .where(week_filter)
            .selectExpr("id AS order_id", purchase_expr)
        )
        items = orders.selectExpr("order_id", "'p' AS product_id")
        products = spark.sql("SELECT 'p' AS product_id, 'c' AS product_category_name")
        return to_sorted_rows(
            forecast_demand(items, orders, products, date(2024, 10, 7))
        )[0][-1]

    assert run_forecast("true") == pytest.approx(1)
    assert run_forecast("id NOT BETWEEN 110 AND 140") > 1.01


def test_segments(spark, data_dir):
    rfm_sql = f"""
        SELECT customer_unique_id, max(max(bought)) OVER () - max(bought), count(DISTINCT order_id),
               coalesce(sum(payment_value), 0)
        FROM {PURCHASES_SQL} LEFT JOIN keyed_order_payments USING (order_id) GROUP BY customer_unique_id"""
    rows = to_sorted_rows(queries.customer_segments(spark, data_dir))
    assert [row[:4] for row in rows] == fetch_sql_rows(rfm_sql, data_dir)
    log_rfm = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    segments = np.array([row[4] for row in rows])
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((features - features[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert np.choose(segments, distances).sum() <= 0.35 * (features**2).sum()


def test_recommendations(spark, data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_before_cutoff in fetch_sql_rows(
        """SELECT customer_id, product_id, event_time < '2024-12-25 00:00:00+00' FROM click_events
           WHERE event_type IN ('page_view', 'add_to_cart', 'checkout') AND customer_id || product_id IS NOT NULL""",
        data_dir,
    ):
        (history if is_before_cutoff else holdout)[customer].add(product)
    popularity = Counter(
        product for products in history.values() for product in products
    )
    recs = defaultdict(list)
    for customer, *rec in to_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recs[customer].append(rec)

    assert recs.keys() <= history.keys()
    for customer, seen in history.items():
        expected_count = min(10, len(popularity) - len(seen))
        assert [rank for rank, _, _ in recs[customer]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {product for _, product, _ in recs[customer] if product in popularity}
                - seen
            )
            == expected_count
        )
        scores = [score for *_, score in recs[customer]]
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)

    ground_truth = {
        customer: unseen
        for customer, seen in history.items()
        if (unseen := holdout[customer] - seen)
    }
    if len(ground_truth) >= MIN_SAMPLE_SIZE:
        most_popular = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline_hits = sum(
            not unseen.isdisjoint(
                islice(
                    (
                        product
                        for product in most_popular
                        if product not in history[customer]
                    ),
                    10,
                )
            )
            for customer, unseen in ground_truth.items()
        )
        hits = sum(
            any(product in unseen for _, product, _ in recs[customer])
            for customer, unseen in ground_truth.items()
        )
        assert hits >= 1.2 * baseline_hits


def test_bot_scores_cover_every_session(spark, odd_data):
    scored_df = queries.session_anomaly_scores(spark, odd_data).select(
        "session_id", "bot_like", "bot_score"
    )
    assert_scores(
        to_sorted_rows(scored_df), fetch_sql_rows("FROM session_flags", odd_data), 0.5
    )


def test_bot_scores_outperform_count_rule_on_self_declared_crawlers(spark, large_data):
    """The model never reads the user agent text, so a crawler user agent is an independent label."""
    labels_sql = "SELECT session_id, bool_or(coalesce(user_agent, '') LIKE '%crawler%') FROM click_events GROUP BY ALL"
    _, is_crawler = zip(*fetch_sql_rows(labels_sql, large_data))
    scored_df = queries.session_anomaly_scores(spark, large_data).select(
        "session_id", "bot_like", "bot_score"
    )
    _, rule_flags, scores = zip(*to_sorted_rows(scored_df))
    assert area_under_curve(is_crawler, scores) > max(
        0.95, area_under_curve(is_crawler, rule_flags)
    )


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case tables with different outcomes after every model's cutoff."""
    tables = edge_case_tables()
    december_order_ids, other_order_ids = set(), set()
    for order in tables["raw_orders"]:
        order["order_status"] = "canceled"
        if (order["order_purchase_timestamp"] or "").startswith("2024-12"):
            december_order_ids.add(order["order_id"])
            order["order_delivered_customer_date"] = "2025-06-01 00:00:00"
        else:
            other_order_ids.add(order["order_id"])
    december_order_ids -= other_order_ids
    for item in tables["raw_order_items"]:
        item |= {
            "shipping_limit_date": None,
            **({"product_id": "p1"} if item["order_id"] in december_order_ids else {}),
        }
    for payment in tables["raw_order_payments"]:
        if payment["order_id"] in december_order_ids:
            payment["payment_value"] = "5000"
    for review in tables["raw_order_reviews"]:
        if (review["review_creation_date"] or "").startswith("2024-12") and review[
            "review_score"
        ] in ("4", "5"):
            review["review_score"] = "1"
    tables["click_events"] = [
        click for click in tables["click_events"] if click["event_time"].day < 25
    ]
    return write_tables(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize(
    "model",
    [
        queries.churn_scores,
        queries.demand_forecast,
        queries.late_delivery_risk,
        queries.review_sentiment,
        queries.product_recommendations,
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, odd_data, other_future, model
):
    original, perturbed = (
        [row[-1] for row in to_sorted_rows(model(spark, path))]
        for path in (odd_data, other_future)
    )
    assert original == pytest.approx(perturbed, rel=1e-6)
