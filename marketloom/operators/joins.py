"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.errors import SchemaMismatchError
from marketloom.functions.times import MICROS_PER_SECOND, MINUTE
from marketloom.operators.running import aggregate_preceding_rows


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join ``df``, whose join key may be heavily skewed, to ``lookup_df``.

    No broadcast is forced: Spark broadcasts ``lookup_df`` only if it is small enough. Otherwise
    adaptive query execution splits skewed partitions, but only if the join reads two plain shuffles
    and no later step relies on its partitioning. Grouping ``lookup_df`` by the key just before the join,
    or grouping by the key after it, would silently disable that. Adding the key's hash to the join
    key gives the join its own shuffles, so skew handling always applies.

    Null keys never match. If they are common, pass a ``row_id`` column to salt them across all tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched := [
        column for column in join_keys if left_types[column] != right_types[column]
    ]:
        raise SchemaMismatchError(
            f"The two sides of a lookup hold {mismatched} as different types, which hash differently"
        )
    key_hash = left_hash = f"xxhash64({', '.join(join_keys)})"
    if row_id:
        left_hash = f"IF({' OR '.join(f'{column} IS NULL' for column in join_keys)}, xxhash64({row_id}), {key_hash})"
    df = df.selectExpr("*", f"{left_hash} AS _route")
    lookup_df = lookup_df.selectExpr("*", f"{key_hash} AS _route")
    return df.join(lookup_df, ["_route", *join_keys], how).drop("_route")


def flag_unmatched_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    flag_col: str,
    row_id: str | None = None,
) -> DataFrame:
    """Left join to ``lookup_df``, which must have one row per key, and flag non-null keys with no match."""
    return (
        lookup(df, lookup_df.selectExpr("*", "true AS _known"), on, row_id=row_id)
        .selectExpr("*", f"{on} IS NOT NULL AND _known IS NULL AS {flag_col}")
        .drop("_known")
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    *,
    key: Sequence[str],
    row_time: str,
    event_time: str,
    within_seconds: int,
    forward: bool = False,
    name: str = "match",
) -> DataFrame:
    """Add the nearest event with the same key, at or before each row's time, as the struct column ``name``.

    With ``forward``, match the nearest event at or after the row's time. The struct is null if no event is within
    ``within_seconds``. Ties are broken by the events' other columns in order, taking the greatest for a backward
    join and the least for a forward join. Keys and timestamps must not be null.

    Rows and events are unioned into one timeline and scanned once, so each row is paired with at most one
    event regardless of how many its key has.
    """
    payload_cols = [
        column for column in events.columns if column not in (*key, event_time)
    ]
    sign = -1 if forward else 1
    timeline = df.selectExpr(
        "*", f"{sign} * unix_micros({row_time}) AS _at"
    ).unionByName(
        events.selectExpr(
            *key,
            f"{sign} * unix_micros({event_time}) AS _at",
            f"struct({', '.join([event_time, *payload_cols])}) AS _event",
        ),
        allowMissingColumns=True,
    )
    with_nearest_event = aggregate_preceding_rows(
        timeline,
        "min" if forward else "max",
        "_event",
        key=key,
        order="_at, _event IS NULL",
        slice_by=f"_at div {MINUTE * MICROS_PER_SECOND}",
        name="_nearest",
    )
    gap_micros = f"abs(unix_micros({row_time}) - unix_micros(_nearest.{event_time}))"
    return with_nearest_event.filter("_event IS NULL").selectExpr(
        *df.columns,
        f"CASE WHEN {gap_micros} <= {within_seconds * MICROS_PER_SECOND} THEN _nearest END AS {name}",
    )
