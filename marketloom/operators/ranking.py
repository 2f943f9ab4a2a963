"""Top-N selection and deduplication per key.

Spark applies a ``row_number`` limit both before and after the shuffle, so each task shuffles at most
N rows per key, even for heavily skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    df: DataFrame, key: Sequence[str], order: str, count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with a one-based rank in ``rank_col``."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {count}")


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key by ``order``. Unlike ``dropDuplicates``, this does not depend on storage order."""
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")
