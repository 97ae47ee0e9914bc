"""File system utilities that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._system, self._location = resolve_hadoop_path(spark, path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def _child(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """List entry names, excluding markers and checksums. Empty if the folder is missing."""
        if not self._system.exists(self._location):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_name = f".{uuid.uuid4().hex}.tmp"
        with closing(self._system.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")
