"""Buyer churn and segmentation models. A buyer may have several accounts; orders of every status are included."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.functions.money import total
from marketloom.functions.orders import PURCHASE_DATE
from marketloom.models.classifier import fit_and_score, with_features
from marketloom.operators.joins import lookup
from marketloom.session import in_parallel
from marketloom.sources.scratch import materialize
from marketloom.warehouse.facts import with_paid_total

CHURN_FEATURES = {
    "recency": "ln(days_since_last)",
    "tenure": "ln(30 + days_since_first)",
    "frequency": "ln(prior_orders)",
    "last_quarter": "log1p(orders_90d)",
    "last_half_year": "log1p(orders_180d)",
    "order_value": "log1p(greatest(paid / prior_orders, 0))",
}
RFM_COLUMNS = ("recency_days", "order_count", "paid_total")
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
CLUSTERING_RESTARTS = 3


def build_purchases(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the purchase date and amount paid for each order with a purchase timestamp and a known buyer."""
    return (
        lookup(with_paid_total(orders, payments), customers, "customer_id", "inner")
        .selectExpr(
            "customer_unique_id", f"{PURCHASE_DATE} AS purchase_date", "paid_total"
        )
        .dropna()
    )


def predict_churn(purchases: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Predict the probability that each existing buyer makes no purchase in the ``horizon_days`` from ``cutoff``.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
    ``purchases`` is the output of ``build_purchases``. ``churned`` is the actual outcome.
    """
    before_snapshot = "age > 0"
    snapshots = materialize(
        purchases.selectExpr("*", f"explode(array(0, {horizon_days})) AS shift")
        .selectExpr("*", f"datediff(DATE '{cutoff}', purchase_date) - shift AS age")
        .groupBy("customer_unique_id", "shift")
        .agg(
            *alias_expressions(
                prior_orders=f"count_if({before_snapshot})",
                days_since_last=f"min(age) FILTER (WHERE {before_snapshot})",
                days_since_first="max(age)",
                orders_90d="count_if(age BETWEEN 1 AND 90)",
                orders_180d="count_if(age BETWEEN 1 AND 180)",
                paid=f"sum(paid_total) FILTER (WHERE {before_snapshot})",
                churned=f"count_if(age <= 0 AND age > -{horizon_days}) = 0",
            )
        )
        .filter("prior_orders > 0"),
        "snapshots",
    )
    buyers = with_features(snapshots, CHURN_FEATURES)
    scored = fit_and_score(
        buyers.filter("shift > 0"),
        buyers.filter("shift = 0"),
        "churned",
        "churn_probability",
        0.01,
    )
    return scored.select(
        "customer_unique_id", "prior_orders", "churned", "churn_probability"
    )


def segment_customers(purchases: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers on log-transformed, standardised recency, order count and spend (RFM).

    ``purchases`` is the output of ``build_purchases``. Recency is measured from its latest purchase date.
    """
    totals = materialize(
        purchases.groupBy("customer_unique_id").agg(
            *alias_expressions(
                last_purchase="max(purchase_date)",
                order_count="count(*)",
                paid_total=total("paid_total"),
            )
        ),
        "buyers",
    )
    latest_date = totals.selectExpr("max(last_purchase)").first()[0]
    buyers = totals.selectExpr(
        "customer_unique_id",
        f"datediff(DATE '{latest_date or date.min}', last_purchase) AS recency_days",
        "order_count",
        "paid_total",
    )
    if latest_date is None:
        return buyers.selectExpr("*", "0 AS segment")
    log_rfm = with_features(
        buyers, {column: f"log1p(greatest({column}, 0))" for column in RFM_COLUMNS}
    )
    scaled = (
        StandardScaler(inputCol="features", outputCol="point", withMean=True)
        .fit(log_rfm)
        .transform(log_rfm)
    )
    models = in_parallel(
        purchases.sparkSession,
        lambda seed: KMeans(
            k=num_segments,
            seed=seed,
            tol=0.01,
            featuresCol="point",
            predictionCol="segment",
        ).fit(scaled),
        range(CLUSTERING_RESTARTS),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*buyers.columns, "segment")
