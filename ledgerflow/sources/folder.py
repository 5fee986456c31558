"""Small-file I/O on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from typing import ClassVar

from pyspark.sql import SparkSession

_RETIRED = "_replaced"


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the session's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._at()).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names in this folder or ``subfolder``. Return an empty list if it doesn't exist."""
        entries = (
            self._fs.listStatus(self._at(subfolder)) if self.exists(subfolder) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def retired(self) -> list[str]:
        """List the archive paths of replaced entries from earlier runs. Readers ignore these paths."""
        return [
            f"{self.path}/{_RETIRED}/{name}" for name in sorted(self.names(_RETIRED))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary entry to ``name``, which must not already exist."""
        self._fs.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")


class ManagedFolder(Folder):
    """A randomly named folder created by this object. Only data written to a managed folder is ever deleted."""

    # File names of each entry published by this application, keyed by destination path.
    _handed_over: ClassVar[dict[str, set[str]]] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        if self.exists() or not self._fs.mkdirs(self._at()):
            raise FileExistsError(f"{self.path} cannot be created as a new folder")

    def remove(self, entry: str = "") -> None:
        """Recursively delete the folder or one of its entries."""
        self._fs.delete(self._at(entry), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._at())

    def hand_over(self, entry: str, parent: Folder, name: str) -> None:
        """Publish a fully written entry by moving it to ``name`` in this folder's ``parent``."""
        files = set(self.names(entry))
        parent.publish(f"{self.name}/{entry}", name)
        self._handed_over[f"{parent.path}/{name}"] = files

    @classmethod
    def retire(cls, parent: Folder, name: str) -> None:
        """Delete an entry if it contains exactly the files this application published; otherwise archive it."""
        if cls._handed_over.pop(f"{parent.path}/{name}", None) == set(
            parent.names(name)
        ):
            parent._fs.delete(parent._at(name), True)
        else:
            parent.publish(name, f"{_RETIRED}/{uuid.uuid4().hex}/{name}")
