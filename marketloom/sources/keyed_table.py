"""A Parquet table with one row per key that supports upserts without a full reload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketloom.errors import UnknownSourceError
from marketloom.operators.ranking import first_per_key
from marketloom.operators.reports import union_all
from marketloom.sources.scratch import ManagedFolder
from marketloom.sources.storage import Location

# Maximum number of keys to push down as an IN filter; larger sets use a min/max range filter.
MAX_LISTED_KEYS = 1_000
# Rewrite the full table only when its deltas reach this fraction of the snapshot size.
REWRITE_THRESHOLD = 0.25

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class KeyedTable:
    """A merge-on-read table of numbered versions under ``root``: a ``full`` snapshot plus ``changes``, sorted by key.

    Versions are immutable and visible only after Spark commits them, so a partial write leaves the table unchanged.
    An upsert writes only the changed rows as a delta. After ``max_changes`` deltas, they are compacted into one
    ``merged`` version, or into a new snapshot if they are large. Only one writer at a time is supported. It deletes
    the superseded versions that it wrote itself; those from earlier runs are listed by ``superseded``.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: Sequence[str], max_changes: int = 20
    ):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.max_changes = max_changes
        self._written: dict[int, ManagedFolder] = {}

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current table state. Subsequent upserts do not change the returned DataFrame."""
        return self._read(list(self._live_versions().values()), lit(True))

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, using predicate pushdown to skip Parquet pages."""
        leading_key = col(self.key[0])
        key_values = (
            keys_df.select(leading_key)
            .distinct()
            .limit(MAX_LISTED_KEYS + 1)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        if len(key_values) <= MAX_LISTED_KEYS:
            key_filter = leading_key.isin(key_values)
        else:
            bounds = keys_df.select(F.min(leading_key), F.max(leading_key)).toArrow()
            key_filter = leading_key.between(
                *(bound[0].as_py() for bound in bounds.columns)
            )
        return self._read(list(self._live_versions().values()), key_filter)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique non-null keys, and return a scan of the written rows."""
        live_versions = self._live_versions()
        if len(live_versions) > self.max_changes:
            self._consolidate(live_versions)
            live_versions = self._live_versions()
        return self._write(
            df,
            max(live_versions, default=-1) + 1,
            "changes" if live_versions else "full",
        )

    def superseded(self) -> list[str]:
        """List version directories that new readers no longer need, for cleanup by the owner's retention job."""
        live_versions = self._live_versions()
        dir_names = Location(self.spark, self.root).folder_names()
        older_paths = (
            f"{self.root}/{name}"
            for name in dir_names
            if _parse_version_number(name) < max(live_versions, default=0)
        )
        return [path for path in older_paths if path not in live_versions.values()]

    def _consolidate(self, live_versions: dict[int, str]) -> None:
        """Compact the live versions, retaining them until the next compaction because readers may still use them."""
        *delta_paths, snapshot_path = live_versions.values()
        delta_bytes = sum(Location(self.spark, path).size() for path in delta_paths)
        needs_rewrite = (
            not delta_paths
            or delta_bytes
            >= REWRITE_THRESHOLD * Location(self.spark, snapshot_path).size()
        )
        paths, version_type = (
            ([*delta_paths, snapshot_path], "full")
            if needs_rewrite
            else (delta_paths, "merged")
        )
        self._write(self._read(paths, lit(True)), max(live_versions) + 1, version_type)
        for version in [
            version
            for version in self._written
            if version < max(live_versions) and version not in live_versions
        ]:
            self._written.pop(version).remove()

    def _write(self, df: DataFrame, version: int, version_type: str) -> DataFrame:
        version_dir = ManagedFolder(
            self.spark, self.root, f"{version:010d}-{version_type}"
        )
        df.sortWithinPartitions(*self.key).write.options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(version_dir.path, "append")
        self._written[version] = version_dir
        return df.sparkSession.read.schema(df.schema).parquet(version_dir.path)

    def _read(self, paths: list[str], key_filter: Column) -> DataFrame:
        """Return the latest row for each key matching ``key_filter``. ``paths`` must be ordered newest first."""
        if not paths:
            raise UnknownSourceError(f"No table has been written to {self.root}")
        base_df = self.spark.read.parquet(paths[-1]).filter(key_filter)
        if len(paths) == 1:
            return base_df
        deltas_df = union_all(
            self.spark.read.schema(base_df.schema)
            .parquet(path)
            .filter(key_filter)
            .selectExpr("*", f"{age} AS _age")
            for age, path in enumerate(paths[:-1])
        )
        latest_df = first_per_key(deltas_df, self.key, "_age").drop("_age")
        return (
            base_df.join(latest_df, self.key, "left_anti")
            .select(*base_df.columns)
            .unionByName(latest_df)
        )

    def _live_versions(self) -> dict[int, str]:
        """Map committed, non-superseded version numbers to paths, from the newest back to the last full snapshot."""
        root = Location(self.spark, self.root)
        live_versions = {}
        found_merged = False
        for name in reversed(root.folder_names()):
            version_type = name.split("-")[1]
            if (version_type == "full" or not found_merged) and (
                root / f"{name}/_SUCCESS"
            ).exists():
                live_versions[_parse_version_number(name)] = f"{self.root}/{name}"
                found_merged = version_type == "merged"
                if version_type == "full":
                    break
        return live_versions


def _parse_version_number(dir_name: str) -> int:
    return int(dir_name.split("-")[0])
