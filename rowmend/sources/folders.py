"""Hadoop file system utilities and the shared directory for intermediate data."""

import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowmend-"))
    return sc.getCheckpointDir()


def unique_path(parent: str, prefix: str) -> str:
    """Return a unique, UUID-suffixed path under ``parent``."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, exposing the operations needed for publishing."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_same_as(self, other: "FileSystem") -> bool:
        """Return whether both file systems have the same URI, which allows renames between them."""
        return self._files.getUri().equals(other._files.getUri())

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name that `names` would list, or None, without fetching the others from the JVM."""
        entries = self._files.globStatus(self._path(pattern))
        return entries[-1].getPath().getName() if entries else None

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> bool:
        """Rename a directory. If ``destination`` exists, this either fails or moves ``source`` inside it."""
        destination_path = self._path(destination)
        self._files.mkdirs(destination_path.getParent())
        return self._files.rename(self._path(source), destination_path)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(FileSystem):
    """A uniquely named directory under ``parent``, owned by the current run.

    These are the only paths the library can delete, so no argument, setting or stored value can
    cause it to delete user data.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self._own_path = unique_path(parent, prefix)

    @property
    def path(self) -> str:
        return self._own_path

    def remove(self) -> None:
        self._files.delete(self._path(self._own_path), True)
