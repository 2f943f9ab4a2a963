"""Directory listings and marker files on any Hadoop-compatible file system (HDFS, object store, local)."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which catalogs require instead of a relative path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of all direct children, or an empty list if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def folder_names(self) -> list[str]:
        """Return the sorted names of direct subdirectories, excluding those Spark treats as hidden."""
        names = (
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_sizes(self) -> dict[str, int]:
        """Map each file name in this directory to its size in bytes, excluding files Spark treats as hidden."""
        sizes = (
            (entry.getPath().getName(), entry.getLen())
            for entry in self._entries()
            if entry.isFile()
        )
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file. It has no content, so it cannot be partially written."""
        self._files.create(self._path).close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _entries(self) -> list:
        return list(self._files.listStatus(self._path)) if self.exists() else []
