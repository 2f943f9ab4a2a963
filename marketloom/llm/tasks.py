"""Helpers for running this package's NumPy code in Spark tasks on size-bounded blocks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.llm.arrays import get_column_buffers, iter_row_slices
from marketloom.sources.scratch import scratch_folder
from marketloom.sources.storage import Location

# Intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 2 * 1024 * 1024

_LIBRARY_PATH = Path(__file__).parents[1]
_SHIPPED_CONTEXTS = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless it was already submitted to Spark as an archive."""
    with _SHIP_LOCK:
        if spark.sparkContext not in _SHIPPED_CONTEXTS and _LIBRARY_PATH.is_dir():
            target = (
                Location(spark, scratch_folder(spark, "library"))
                / f"{_LIBRARY_PATH.name}-tasks.zip"
            )
            target.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(target.uri())
            _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _LIBRARY_PATH.rglob("*.py"):
            archive.write(module, module.relative_to(_LIBRARY_PATH.parent))
    return buffer.getvalue()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of a string or binary column, each covering at most ``limit`` bytes or a single row."""
    return iter_row_slices(get_column_buffers(column)[1], limit)


def map_blocks(
    df: DataFrame,
    sizing_col: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Split rows into blocks by the byte size of ``sizing_col`` and map each block to output columns with ``func``."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch[sizing_col], limit):
                yield pa.record_batch(list(func(batch[block])), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
