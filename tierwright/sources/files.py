"""Small-file I/O and directory operations on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def lies_within(self, other: "Folder") -> bool:
        return f"{self.uri}/".startswith(f"{other.uri.rstrip('/')}/")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def create_folders(self, *names: str) -> None:
        for name in names:
            self._fs.mkdirs(self._new_path(self._path, name))

    def bytes_under(self, name: str) -> int:
        return self._fs.getContentSummary(self._new_path(self._path, name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._new_path(self._path, f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")
