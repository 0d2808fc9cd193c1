"""File system utilities for operations other than reading and writing tables."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


class Files:
    """Hadoop FileSystem wrapper for uniform access to local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def versions(self, path: str) -> dict[str, list[int]]:
        """Map each non-hidden file at or under ``path`` to its size and modification time."""
        file_versions = {}
        for status in self._system.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if is_hidden(entry_path.rpartition("/")[2]):
                continue
            if status.isDirectory():
                file_versions |= self.versions(entry_path)
            else:
                file_versions[entry_path] = [
                    status.getLen(),
                    status.getModificationTime(),
                ]
        return file_versions

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to ``path`` atomically. An existing file is never overwritten."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)


class OwnFolder(Files):
    """A new, uniquely named directory. The library never deletes anything outside one of these."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self.make_folder(self.path)

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)

    def empty(self, but: str) -> None:
        """Delete everything in the directory except the entry named ``but``."""
        for name in self.names(self.path):
            if name != but:
                self._system.delete(self._path(f"{self.path}/{name}"), True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()
