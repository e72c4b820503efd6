"""Basic file operations on any file system accessible to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.location).getFileSystem(hadoop_conf)
        self._reserved: set[str] = set()

    def url(self, name: str) -> str:
        return f"{self.location}/{name}"

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted, non-hidden entries, or an empty list if it is missing."""
        if not self._files.exists(self._path(name)):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(name))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._new_path(target_path.getParent(), f".{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.url(name))

    def reserve(self, parent: str) -> str:
        """Reserve a unique subdirectory name under ``parent`` that this instance may delete."""
        name = f"{parent}/{uuid4().hex}"
        self._reserved.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether this instance reserved ``name`` or its immediate parent directory."""
        return name in self._reserved or name.rpartition("/")[0] in self._reserved

    def remove(self, name: str) -> None:
        if not self.owns(name):
            raise ValueError(f"{self.url(name)} was not made by this run")
        self._files.delete(self._path(name), True)
        self._reserved.discard(name)

    def _path(self, name: str):
        return self._new_path(self.url(name))
