"""Read and write small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop.Path(self._root, name)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def contains(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return an entry's recursive size in bytes, or 0 if it does not exist."""
        if not self.contains(name):
            return 0
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Parse a JSON file. Return None if it is missing; raise ``ValueError`` if it is corrupt."""
        if not self.contains(name):
            return None
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            raise ValueError(f"{self.path}/{name} is damaged") from error
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically so that readers never see a partial write."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has already published {self.path}/{name}"
            )

    def claim(self) -> None:
        """Mark the folder as riskloom output that later runs may overwrite.

        Raises ``FileExistsError`` for a non-empty folder with no ownership marker. The marker file
        is stored next to the folder so it survives overwrites. Partitions share their table's marker.
        """
        table_path = self._root
        while "=" in table_path.getName():
            table_path = table_path.getParent()
        marker_path = self._hadoop.Path(
            table_path.getParent(), f".{table_path.getName()}.riskloom"
        )
        if self._files.exists(marker_path):
            return
        if (
            self._files.exists(table_path)
            and len(self._files.listStatus(table_path)) > 0
        ):
            raise FileExistsError(
                f"{table_path} was not written by riskloom and will not be replaced"
            )
        self._files.create(marker_path).close()
