"""Binary classifier shared by the scoring models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from marketloom.sources.scratch import temporary_workspace

MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Assemble named numeric expressions into a ``features`` vector column, replacing nulls with 0."""
    features_sql = ", ".join(
        f"coalesce(CAST({expression} AS double), 0)" for expression in features.values()
    )
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def fit_and_score(
    train_df: DataFrame,
    score_df: DataFrame,
    label_col: str,
    output_col: str,
    penalty: float = 0.001,
    scale: bool = True,
) -> DataFrame:
    """Fit a logistic regression on the boolean ``label_col`` and add its probability to ``score_df`` as ``output_col``.

    Both DataFrames must have a ``features`` column. Falls back to a Laplace-smoothed base rate if either class is
    missing from the training data.
    """
    train_df = train_df.selectExpr("features", f"CAST({label_col} AS double) AS label")
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        return score_df.withColumn(
            output_col, lit((num_positives + 1) / (num_examples + 2))
        )
    estimator = LogisticRegression(
        regParam=penalty, standardization=scale, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    predictions = _strip_training_summary(
        score_df.sparkSession, estimator.fit(train_df)
    ).transform(score_df)
    return predictions.select(
        *score_df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so it can always be serialised for tasks.

    A newly fitted model references the session through its training summary, and Spark 4.1 cannot serialise a session
    in which any earlier job has observed metrics.
    """
    with temporary_workspace(spark, "model") as workspace:
        model.write().session(spark).save(f"{workspace}/model")
        return LogisticRegressionModel.read().session(spark).load(f"{workspace}/model")
