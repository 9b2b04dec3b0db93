"""Path helpers for any Hadoop-compatible file system, with no delete or move operations."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# IDs are random hex strings, which Spark's default codec cannot compress.
CODEC = "zstd"


@dataclass(frozen=True)
class Location:
    """A path or URI bound to a Spark session. ``location / "name"`` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_mounted(self) -> bool:
        """Return whether this is on a local disk or mounted share, not HDFS or an object store."""
        file_system, _ = self._resolve()
        return file_system.getScheme() == "file"

    def has_data(self) -> bool:
        """Return whether this is a data file or a directory containing one at any depth."""
        file_system, path = self._resolve()
        return file_system.exists(path) and _has_data_files(file_system, path)

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def touch(self) -> None:
        """Create an empty marker file at this path if it does not already exist."""
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.schema(schema).parquet(self.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the Parquet table at this path with ``rows`` and read it back."""
        rows.write.parquet(self.path, mode="overwrite", compression=CODEC)
        return self.read(rows.schema)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def _has_data_files(file_system: JavaObject, path: JavaObject) -> bool:
    """Search recursively for a file that Spark would read, stopping at the first match."""
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        if entry.getPath().getName().startswith(("_", ".")):
            continue
        if entry.isFile() or _has_data_files(file_system, entry.getPath()):
            return True
    return False
