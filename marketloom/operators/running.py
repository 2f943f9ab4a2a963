"""Running sums, minima and maxima that tolerate skewed keys.

A plain window sorts all rows of a key in one task. These operators split the sort order into slices, run a window
over each slice, and combine the result with the aggregate of earlier slices, computed from one summary row per slice.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions

SLICES_PER_PARTITION = 4
# Allowed quantile error at each slice boundary, as a fraction of the slice size.
SLICE_ERROR = 0.1

_COMBINE_EXPRESSIONS = {
    "sum": "coalesce(_carried, 0) + coalesce(_within, 0)",
    "min": "least(_carried, _within)",
    "max": "greatest(_carried, _within)",
}


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"OVER ({partition_by}ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def aggregate_preceding_rows(
    df: DataFrame,
    agg_func: Literal["sum", "min", "max"],
    value_expr: str,
    *,
    key: Sequence[str],
    order: str,
    slice_by: str,
    name: str,
) -> DataFrame:
    """Add the column ``name`` with ``agg_func`` of ``value_expr`` over each key's preceding rows in ``order``.

    ``slice_by`` must be non-decreasing in ``order``, and neither it nor the key may be null. With no
    preceding rows, a sum is 0 and a minimum or maximum is null. ``df`` is read twice.
    """
    slice_keys = [*key, "_slice"]
    sliced = df.selectExpr("*", f"{slice_by} AS _slice")
    prefix_aggregates = (
        sliced.groupBy(*slice_keys)
        .agg(*alias_expressions(_summary=f"{agg_func}({value_expr})"))
        .selectExpr(
            *slice_keys,
            f"{agg_func}(_summary) {_preceding_rows_window(key, '_slice')} AS _carried",
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        sliced.selectExpr(
            "*",
            f"{agg_func}({value_expr}) {_preceding_rows_window(slice_keys, order)} AS _within",
        )
        .join(prefix_aggregates, slice_keys, "left")
        .selectExpr(*df.columns, f"{_COMBINE_EXPRESSIONS[agg_func]} AS {name}")
    )


def with_quantile_slices(
    df: DataFrame, column: str, name: str, num_slices: int | None = None
) -> DataFrame:
    """Bucket a non-null numeric column by approximate quantiles, for sort orders with no natural slices.

    Runs one quantile job. ``num_slices`` defaults to a multiple of the session's shuffle partition count.
    """
    num_slices = num_slices or SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if num_slices == 1:
        return df.selectExpr("*", f"0D AS {name}")
    quantiles = df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], SLICE_ERROR / num_slices
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(
        splits=splits, inputCol=column, outputCol=name, handleInvalid="keep"
    ).transform(df)
