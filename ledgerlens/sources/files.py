"""Small metadata files on any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._to_path(self._path, f".{uuid4().hex}.draft")
        target_path = self._to_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )


class OwnedFolder(Folder):
    """A new, randomly named folder under ``parent``. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/ledgerlens-{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
