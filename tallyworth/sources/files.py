"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import hashlib
import os
import uuid
from collections import defaultdict

from pyspark.sql import SparkSession

# Names of the files and subdirectories created by this run, keyed by directory URI. Nothing else is ever deleted.
_CREATED_IN_THIS_RUN: dict[str, set[str]] = defaultdict(set)


def fingerprint_files(spark: SparkSession, uris: list[str]) -> str:
    """Hash the files' names, sizes and modification times. Moving their directory does not change the hash."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    file_stats = []
    for uri in uris:
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
        status = path.getFileSystem(hadoop_conf).getFileStatus(path)
        file_stats.append(
            (path.getName(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(repr(sorted(file_stats)).encode()).hexdigest()


class Folder:
    """A directory accessed through the session's Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self.uri = self._path.toUri().toString()

    def names(self, subdir: str = "") -> list[str]:
        path = self._child(subdir)
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists.

        Only one concurrent writer succeeds on a local disk or a file system with atomic renames, such as HDFS.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.note_as_made(temp_name)
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._path.toUri().getScheme() != "file":
                return not self.has(name) and self._files.rename(
                    self._child(temp_name), self._child(name)
                )
            # Use a hard link, because a local rename would overwrite an existing target.
            os.link(
                *(
                    self._child(file_name).toUri().getPath()
                    for file_name in (temp_name, name)
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self.delete_if_made(temp_name)

    def move(self, name: str, target: "Folder") -> None:
        destination = target._child(name)
        if not (
            self._files.mkdirs(destination.getParent())
            and self._files.rename(self._child(name), destination)
        ):
            raise OSError(f"{self.uri}/{name} could not be moved to {target.uri}")

    def note_as_made(self, *names: str) -> None:
        """Register files or subdirectories as created by this run."""
        _CREATED_IN_THIS_RUN[self.uri].update(names)

    def made_names(self) -> set[str]:
        return set(_CREATED_IN_THIS_RUN[self.uri])

    def delete_if_made(self, name: str) -> bool:
        """Delete a file or subdirectory only if this run created it. Return whether it was deleted."""
        if name not in _CREATED_IN_THIS_RUN[self.uri]:
            return False
        self._files.delete(self._child(name), True)
        _CREATED_IN_THIS_RUN[self.uri].remove(name)
        return True

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
