"""Tests that sketch-based queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from marketloom.clickstream import traffic
from marketloom.clickstream.queries import approx_daily_visitors, approx_heavy_addresses
from marketloom.quality.queries import column_profile
from marketloom.warehouse.queries import approx_delivery_quantiles
from tests.comparison import fetch_sql_rows, to_sorted_rows


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(
    actual: list[tuple], expected: list[tuple], num_estimates: int
) -> None:
    """Assert that rows match, allowing the last ``num_estimates`` columns to differ by 5% or by 2."""
    assert [row[:-num_estimates] for row in actual] == [
        row[:-num_estimates] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        assert row[-num_estimates:] == pytest.approx(
            expected_row[-num_estimates:], rel=0.05, abs=2
        )


def test_column_profile(spark, data_dir):
    exact_sql = """
        SELECT table_name, column_name, count(line_no), count(line_no) - count(value), count(DISTINCT value)
        FROM declared LEFT JOIN fields USING (table_name, column_name) GROUP BY ALL"""
    assert_close_counts(
        to_sorted_rows(column_profile(spark, data_dir)),
        fetch_sql_rows(exact_sql, data_dir),
        1,
    )


def test_daily_visitors(spark, data_dir):
    exact_sql = """
        WITH dated AS (SELECT *, timezone('UTC', event_time)::DATE AS d FROM click_events)
        SELECT d, count(*), count(DISTINCT session_id), count(DISTINCT customer_id), count(DISTINCT ip_address),
               (SELECT count(DISTINCT customer_id) FROM dated w WHERE w.d BETWEEN e.d - 6 AND e.d)
        FROM dated e GROUP BY d"""
    assert_close_counts(
        to_sorted_rows(approx_daily_visitors(spark, data_dir)),
        fetch_sql_rows(exact_sql, data_dir),
        4,
    )


def test_delivery_quantiles(spark, data_dir):
    exact_sql = """
        SELECT customer_state,
               list_sort(list(date_diff('second', order_purchase_timestamp, order_delivered_customer_date)))
        FROM keyed_orders JOIN keyed_customers USING (customer_id)
        WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL GROUP BY ALL"""
    durations = dict(fetch_sql_rows(exact_sql, data_dir))
    actual = to_sorted_rows(approx_delivery_quantiles(spark, data_dir))
    assert {state: count for state, count, *_ in actual} == {
        state: len(values) for state, values in durations.items()
    }
    for state, count, *quantiles in actual:
        for rank, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations[state]
            assert bisect_right(durations[state], value) >= (rank - 0.005) * count
            assert bisect_left(durations[state], value) <= (rank + 0.005) * count


def test_heavy_hitter_ips(spark, data_dir):
    exact_sql = "SELECT ip_address, count(*) FROM click_events WHERE ip_address IS NOT NULL GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(exact_sql, data_dir))
    estimates = dict(to_sorted_rows(approx_heavy_addresses(spark, data_dir)))
    total_rows = sum(exact_counts.values())
    assert {
        address
        for address, count in exact_counts.items()
        if count >= 0.002 * total_rows
    } <= estimates.keys()
    for address, estimate in estimates.items():
        assert (
            exact_counts[address]
            >= 0.001 * total_rows
            >= abs(estimate - exact_counts[address])
        )


def test_heavy_hitter_thresholds_hold_when_sketch_overflows(spark):
    address_expr = """CASE WHEN id % 500 = 0 THEN 'just enough'
                      WHEN id % 1000 = 1 AND id > 1 THEN 'just too few'
                      ELSE string(id) END"""
    events = spark.range(0, 1_000_000, 1, 16).selectExpr(
        f"{address_expr} AS ip_address"
    )
    assert dict(to_sorted_rows(traffic.find_heavy_hitter_ips(events))) == {
        "just enough": pytest.approx(2_000, abs=1_000)
    }
