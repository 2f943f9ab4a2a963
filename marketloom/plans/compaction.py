"""Small-file compaction for lake tables.

Small files are rewritten once to a staging directory and verified by row count; larger files are left untouched. The
compacted files are then swapped in by renaming. If the job is interrupted, the next run completes the swap.
No other process may write to a table's directory until its compaction has finished.

The original small files are not deleted, because this job did not create them. They are moved outside the table to
``_compaction/<table>/<run>/replaced``, where the lake's owner can restore or remove them.
"""

import json
import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.errors import MarketloomError, RowCountMismatchError
from marketloom.session import in_parallel
from marketloom.sources.lake import Lake
from marketloom.sources.scratch import ManagedFolder
from marketloom.sources.storage import Location

TARGET_FILE_BYTES = 128 * 1024 * 1024

_SMALL_FILES = "_SMALL_FILES"
_VERIFIED = "_VERIFIED"
_FINISHED = "_FINISHED"


def compact_lake(
    lake: Lake,
    table_names: Iterable[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the given tables (default: all unpartitioned, non-streaming ones) and report row and file counts."""
    if table_names is None:
        table_names = [
            name for name in lake.table_names() if _is_flat_folder(lake, name)
        ]
    results = in_parallel(
        lake.spark, lambda name: compact_table(lake, name, target_bytes), table_names
    )
    measures = ("rows_before", "rows_after", "files_before", "files_after")
    schema = pa.schema(
        [("table_name", pa.string()), *((measure, pa.int64()) for measure in measures)]
    )
    records = [{"table_name": name, **result} for name, result in results.items()]
    return lake.spark.createDataFrame(pa.Table.from_pylist(records, schema))


def compact_table(
    lake: Lake, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact an unpartitioned table's files smaller than half of ``target_bytes``, or all files if they fit in one.

    To compact a partitioned table, pass its directory to ``compact_lake`` as a separate lake.
    """
    if not _is_flat_folder(lake, name):
        raise MarketloomError(
            f"{lake.path(name)} is partitioned or belongs to a stream"
        )
    spark = lake.spark
    table_dir = Location(spark, lake.path(name))
    runs_dir = Location(spark, f"{lake.root}/_compaction/{name}")
    for run_dir in runs_dir.folder_names():
        _swap_compacted_files(table_dir, runs_dir / run_dir)

    table_df = spark.read.option("mergeSchema", True).parquet(table_dir.path)
    file_sizes = table_dir.file_sizes()
    reader = spark.read.schema(table_df.schema)
    row_count = table_df.count()
    fits_one_file = sum(file_sizes.values()) <= target_bytes
    small_files = [
        file
        for file, size in file_sizes.items()
        if fits_one_file or size < target_bytes / 2
    ]
    num_output_files = _file_count(
        sum(file_sizes[file] for file in small_files), target_bytes
    )
    if len(small_files) > num_output_files:
        run_dir = ManagedFolder(spark, runs_dir.path, "run")
        small_files_df = reader.parquet(
            *(f"{table_dir.path}/{file}" for file in small_files)
        )
        small_files_df.repartition(num_output_files).write.parquet(
            f"{run_dir.path}/merged"
        )
        _require_row_count(
            reader.parquet(f"{run_dir.path}/merged"),
            small_files_df.count(),
            run_dir.path,
        )
        (run_dir / _SMALL_FILES).write_bytes(json.dumps(small_files).encode())
        (run_dir / _VERIFIED).touch()
        _swap_compacted_files(table_dir, run_dir)
    return {
        "rows_before": row_count,
        "rows_after": reader.parquet(table_dir.path).count(),
        "files_before": len(file_sizes),
        "files_after": len(table_dir.file_sizes()),
    }


def _swap_compacted_files(table_dir: Location, run_dir: Location) -> None:
    """Replace the small files with a run's verified output, unless already swapped or the table has a newer write."""
    verified_marker = run_dir / _VERIFIED
    success_marker = table_dir / "_SUCCESS"
    if not verified_marker.exists() or (run_dir / _FINISHED).exists():
        return
    if not (
        success_marker.exists()
        and success_marker.modified_at() > verified_marker.modified_at()
    ):
        (run_dir / "replaced").make_folder()
        for file in table_dir.file_sizes().keys() & json.loads(
            (run_dir / _SMALL_FILES).read_bytes()
        ):
            (table_dir / file).move_to(run_dir / f"replaced/{file}")
        for file in (run_dir / "merged").file_sizes():
            (run_dir / f"merged/{file}").move_to(table_dir / file)
        table_dir.spark.catalog.refreshByPath(table_dir.path)
    (run_dir / _FINISHED).touch()


def _require_row_count(df: DataFrame, expected: int, path: str) -> None:
    actual = df.count()
    if actual != expected:
        raise RowCountMismatchError(f"{path} holds {actual} rows instead of {expected}")


def _file_count(total_bytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def _is_flat_folder(lake: Lake, name: str) -> bool:
    """Return whether the table is unpartitioned and not tracked by a streaming sink's metadata log."""
    table_dir = Location(lake.spark, lake.path(name))
    metadata_logs = (
        table_dir / "_spark_metadata",
        Location(lake.spark, f"{lake.root}/_spark_metadata"),
    )
    return not (table_dir.folder_names() or any(log.exists() for log in metadata_logs))
