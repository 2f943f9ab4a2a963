"""Full and incremental extraction of source tables into the lake's bronze layer."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions import identifier, literal
from marketloom.operators.reports import union_all
from marketloom.schema import TABLES
from marketloom.session import in_parallel
from marketloom.sources.lake import Lake, TableStore, append_files
from marketloom.sources.storage import Location


def bronze_layer(spark: SparkSession, lake_root: str) -> Lake:
    """Return the lake's bronze layer, which holds unmodified copies of source tables."""
    return Lake(spark, f"{lake_root}/bronze")


def extract_tables(
    read_table: Callable[[str], DataFrame],
    bronze: Lake,
    names: Iterable[str] = tuple(TABLES),
) -> dict[str, DataFrame]:
    """Snapshot each table independently and without modification, overwriting any previous snapshot.

    ``read_table`` reads a source table by name, e.g. ``Database.read``. There is no shuffle: each reader
    writes its own files. Returns a DataFrame over each output directory.
    """
    return in_parallel(
        bronze.spark, lambda name: bronze.write(name, read_table(name)), names
    )


def measure_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the column, row and null counts of each table."""
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
            " + ".join(
                f"count_if({identifier(column)} IS NULL)" for column in df.columns
            )
            + " AS null_count",
        )
        for name, df in tables.items()
    )


def extract_new_rows(
    source_df: DataFrame,
    bronze: Lake,
    name: str,
    watermark_column: str,
    partition_by: str,
) -> int:
    """Append source rows above the committed watermark to a partitioned directory and return the new row count.

    ``watermark_column`` must be a unique, monotonically increasing integer. Each run records its target
    watermark, appends the rows, then commits the watermark. If the previous run started but never committed,
    it may have left a partial write, so rows that were already written are skipped.
    """
    watermark_dir = _watermark_location(bronze, name)
    committed = _latest_watermark(watermark_dir, "saved")
    started = _latest_watermark(watermark_dir, "started")
    is_new = "true" if committed is None else f"{watermark_column} > {committed}"
    new_row_count, high_watermark = (
        source_df.filter(is_new)
        .selectExpr("count(*)", f"max({watermark_column})")
        .first()
    )
    if not new_row_count:
        return 0

    batch_df = source_df.filter(f"{is_new} AND {watermark_column} <= {high_watermark}")
    if started != committed and Location(bronze.spark, bronze.path(name)).exists():
        written_df = (
            bronze.spark.read.schema(source_df.schema)
            .parquet(bronze.path(name))
            .filter(is_new)
        )
        batch_df = batch_df.join(written_df, watermark_column, "left_anti").select(
            *source_df.columns
        )
    (watermark_dir / f"{high_watermark}.started").touch()
    append_files(
        batch_df.hint("rebalance", partition_by), bronze.path(name), partition_by
    )
    (watermark_dir / f"{high_watermark}.saved").touch()
    return new_row_count


def unextracted_rows(
    source: TableStore, bronze: Lake, name: str, watermark_column: str
) -> DataFrame:
    """Return the source rows that ``extract_new_rows`` has not yet extracted."""
    committed = _latest_watermark(_watermark_location(bronze, name), "saved")
    return (
        source.read(name)
        if committed is None
        else source.read_beyond(name, watermark_column, committed)
    )


def _watermark_location(bronze: Lake, name: str) -> Location:
    return Location(bronze.spark, f"{bronze.root}/_positions/{name}")


def _latest_watermark(directory: Location, state: str) -> int | None:
    return max(
        (
            int(name.split(".")[0])
            for name in directory.names()
            if name.endswith(f".{state}")
        ),
        default=None,
    )
