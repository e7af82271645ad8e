"""Helpers for small files and directories, built on the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return sorted names of non-hidden entries, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename a file or directory, raising FileExistsError if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> "OwnLocation":
        """Write JSON to a hidden temp file, then rename it so readers never see a partial write."""
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return OwnLocation(self.spark, self.path)

    def remember(self, default_factory: Callable[[], Any]) -> Any:
        """Read this JSON file, initializing it from `default_factory` if it doesn't exist."""
        if not self.exists():
            self.create_json(default_factory())
        return self.read_json()


class OwnLocation(Location):
    """A file or directory created by this run. The library never deletes any other paths."""

    def remove(self) -> None:
        self._files.delete(self._path, True)


class UniqueFolder(OwnLocation):
    """A directory with a unique, randomly generated name."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
