"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

import re
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RENAME_LOCK = Lock()


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


class Folder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def make(self, subfolder: str) -> None:
        self._fs.mkdirs(self._path(subfolder))

    def names(self, subfolder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(subfolder))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            # Lock because a local rename overwrites. HDFS refuses to, which also resolves races between applications.
            with _RENAME_LOCK:
                if not self.exists(name) and self._fs.rename(
                    temp_path, self._path(name)
                ):
                    return True
        except Py4JJavaError:
            if not self.exists(name):
                raise
        if not self.exists(name):
            raise OSError(f"could not create {self.uri}/{name}")
        return False

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {self.uri}/{name} to {new_name}")


class TemporaryFolder(Folder):
    """A uniquely named subfolder that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid4().hex}")
        self._location = self._new_path(self.uri)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)
