"""Test the physical plan properties that let jobs scale to large, skewed data."""

import re
from collections import Counter
from datetime import date

import pytest

from marketloom.clickstream import queries as clickstream
from marketloom.models import recommendations
from marketloom.models.recommendations import candidate_cluster_positions
from marketloom.operators.joins import lookup
from marketloom.operators.ranking import first_per_key
from marketloom.quality import queries as quality
from marketloom.session import configured
from marketloom.warehouse import queries as warehouse

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        facts = spark.range(0, 60_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id % 5000) AS k", "md5(string(id)) AS text"
        )
        lookup_df = first_per_key(
            spark.range(10_000).selectExpr("id % 5000 AS k", "id"), ["k"], "id"
        )
        totals_df = (
            lookup(facts, lookup_df, "k")
            .groupBy("k")
            .agg({"text": "max", "id": "count"})
        )
        assert sum(row["count(id)"] for row in totals_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(totals_df)


def max_partition_fraction(df) -> float:
    sizes = Counter(
        df.selectExpr("*", "spark_partition_id() AS part").toArrow()["part"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_null_keys_and_scraper_candidates_are_evenly_partitioned_without_aqe(spark):
    with configured(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        clicks_df = spark.range(30_000).selectExpr(
            "id", "IF(id % 2 = 0, NULL, id) AS k"
        )
        assert (
            max_partition_fraction(
                lookup(clicks_df, spark.range(100).toDF("k"), "k", row_id="id")
            )
            < 0.05
        )
        scraper_df = spark.sql(
            "SELECT 'scraper' AS customer_id, 'shop' AS shelf, 400000L AS picks"
        )
        positions_df = candidate_cluster_positions(scraper_df, 10)
        assert max_partition_fraction(positions_df) < 0.07
        assert set(
            positions_df.selectExpr(
                "count(*)", "count(DISTINCT place)", "max(place) + 1"
            ).first()
        ) == {400_010}


def test_recommendations_shuffle_numeric_keys_but_break_ties_by_product_id(
    spark, monkeypatch
):
    schemas_with_strings = []

    def lookup_spy(df, *args):
        if "string" in dict(df.dtypes).values():
            schemas_with_strings.append(df.columns)
        return lookup(df, *args)

    monkeypatch.setattr(recommendations, "lookup", lookup_spy)
    views_df = spark.range(30).selectExpr(
        "'c' || id AS customer_id",
        "'p' || id AS product_id",
        "'page_view' AS event_type",
        "timestamp_seconds(id) AS event_time",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        recommended = (
            recommendations.recommend_products(views_df, date(2024, 1, 1))
            .drop("score")
            .collect()
        )
    assert sorted(recommended) == sorted(
        (f"c{customer}", rank, product)
        for customer in range(30)
        for rank, product in enumerate(
            sorted(f"p{i}" for i in range(30) if i != customer)[:10], 1
        )
    )
    assert all("event_time" in columns for columns in schemas_with_strings)


@pytest.mark.parametrize(
    "query",
    [
        warehouse.top_products_by_category,
        warehouse.seller_scorecard,
        clickstream.product_engagement,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_data, query):
    plan = get_executed_plan(query(spark, odd_data))
    assert (
        len(re.findall(r"WindowGroupLimit.*Partial", plan))
        == plan.count("Window [row_number()")
        > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        clickstream.customer_visits,
        clickstream.bot_traffic_sources,
        clickstream.product_engagement,
        clickstream.conversion_funnel,
    ],
)
def test_reused_clicks_are_shuffled_once(spark, odd_data, query):
    result_df = query(spark, odd_data)
    result_df.collect()
    final_plan = get_executed_plan(result_df).split("\n+- == Initial Plan ==")[0]
    assert (
        len(re.findall(r"- Exchange hashpartitioning\([^)]*event_id", final_plan)) == 1
    )


def test_session_summary_shuffles_once_and_prunes_columns(spark, odd_data):
    plan = get_executed_plan(clickstream.session_summary(spark, odd_data))
    assert plan.count("Exchange") == 1
    assert "user_agent" not in plan


def test_data_tests_share_one_shuffle_without_joins(spark, odd_data):
    plan = get_executed_plan(quality.quality_report(spark, odd_data))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_messages_are_parsed_once_without_shuffle(spark, odd_data):
    plan = get_executed_plan(clickstream.parse_events(spark, odd_data))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_deduplication_preserves_column_pruning(spark, odd_data):
    plan = get_executed_plan(warehouse.top_products_by_category(spark, odd_data))
    assert "freight_value" not in plan
    assert "product_weight_g" not in plan
