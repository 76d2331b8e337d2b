"""Directory operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, such as ``hdfs://cluster/data``."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._hadoop_path)
        )
        # Fetch one string, "{folder/a,folder/b}", to avoid a Py4J round trip per entry.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        entries = (
            listing.split(f"{paths[0].getParent().toString()}/")[1:]
            if len(paths)
            else []
        )
        return sorted(entry[:-1] for entry in entries)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._files.create(self._hadoop_path.suffix(f"/{name}"), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        with closing(
            self._files.create(self._hadoop_path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path.suffix(f"/{name}"))) as stream:
            return stream.readAllBytes().decode()


class ManagedFolder(Folder):
    """A directory created and owned by this instance. Only managed directories can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._hadoop_path)

    def remove(self, name: str = "") -> None:
        """Delete the named entry, or the whole directory if no name is given."""
        path = self._hadoop_path.suffix(f"/{name}") if name else self._hadoop_path
        self._files.delete(path, True)
        self._files.cancelDeleteOnExit(path)


class TemporaryFolder(ManagedFolder):
    """A new directory under ``parent_dir``, deleted on request or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.deleteOnExit(self._hadoop_path)
