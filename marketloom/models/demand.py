"""Weekly demand forecasting per product category."""

from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.functions.orders import PURCHASE_DATE
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

WEEKS_PER_YEAR = 52
TREND_HALF_LIFE_WEEKS = WEEKS_PER_YEAR
SHARE_HALF_LIFE_WEEKS = 26
# Noise threshold in Poisson variances. Only squared deviation from the moving average above it counts as seasonality.
NOISE_VARIANCES = 9

# Week 0 starts at the cutoff. Every step of this query runs on one row per calendar week.
_MARKET_FORECAST_SQL = f"""
    WITH calendar AS (
        SELECT explode(sequence(min(week), :weeks - 1)) AS week FROM {{totals}}
    ), history AS (
        SELECT week, IF(week < 0, coalesce(units, 0), NULL) AS units,
               IF(week < 0, pow(2, week / {TREND_HALF_LIFE_WEEKS}), NULL) AS weight
        FROM calendar LEFT JOIN {{totals}} USING (week)
    ), centred AS (
        SELECT *, week - sum(weight * week) OVER () / sum(weight) OVER () AS distance,
               sum(weight * units) OVER () / sum(weight) OVER () AS level
        FROM history
    ), fitted AS (
        SELECT week, units,
               level + IF(count(units) OVER () < 2, 0,
                          distance * sum(weight * distance * units) OVER () / sum(weight * distance * distance) OVER ())
                   AS trend,
               avg(units) OVER (ORDER BY week ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS usual
        FROM centred
    ), seasonal AS (
        SELECT week, trend,
               try_divide(units - usual, usual)
                   * greatest(0, 1 - try_divide({NOISE_VARIANCES} * usual, pow(units - usual, 2))) AS uplift
        FROM fitted
    )
    SELECT week,
           greatest(trend, 0) * (1 + coalesce(lag(uplift, {WEEKS_PER_YEAR}) OVER (ORDER BY week), 0)) AS units
    FROM seasonal
"""


def forecast_demand(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    cutoff: date,
    weeks: int = 12,
) -> DataFrame:
    """Return forecast and actual units per category for the ``weeks`` weeks starting at ``cutoff``.

    Most categories are too sparse to fit individually, so the forecast is top-down: total demand is modelled
    as a linear trend with last year's seasonal uplift, then allocated by each category's recent share.
    The trend is fitted to the full history, exponentially weighted with a one-year half-life.
    """
    category_col = "product_category_name"
    week_expr = f"CAST(floor(datediff({PURCHASE_DATE}, DATE '{cutoff}') / 7) AS int)"
    order_weeks = orders.selectExpr("order_id", f"{week_expr} AS week").filter(
        f"week < {weeks}"
    )
    items_with_week = lookup(items, order_weeks, "order_id", "inner")
    weekly_units = materialize(
        lookup(
            items_with_week,
            products.filter(f"{category_col} IS NOT NULL"),
            "product_id",
            "inner",
        )
        .groupBy(category_col, "week")
        .agg(*alias_expressions(units="count(*)")),
        "weekly-units",
    )
    history = weekly_units.filter("week < 0")
    totals = history.groupBy("week").agg(*alias_expressions(units="sum(units)"))
    market_forecast = items.sparkSession.sql(
        _MARKET_FORECAST_SQL, args={"weeks": weeks}, totals=totals
    ).filter("week >= 0")
    category_shares = (
        history.groupBy(category_col)
        .agg(
            *alias_expressions(
                recent_units=f"sum(units * pow(2, week / {SHARE_HALF_LIFE_WEEKS}))"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {weeks - 1})) AS week")
        .selectExpr(
            category_col,
            "week",
            "try_divide(recent_units, sum(recent_units) OVER (PARTITION BY week)) AS share",
        )
    )
    return (
        category_shares.join(
            market_forecast.withColumnRenamed("units", "market_units"), "week"
        )
        .join(weekly_units, [category_col, "week"], "left")
        .selectExpr(
            category_col,
            f"date_add(DATE '{cutoff}', 7 * week) AS week_start",
            "coalesce(units, 0) AS actual_units",
            "coalesce(share * market_units, 0) AS forecast_units",
        )
    )
