"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether the path is missing or is an empty directory."""
        return not (
            self.exists() and self._files.listStatusIterator(self._path).hasNext()
        )

    def count(self, pattern: str) -> int:
        """Count the entries whose names match a glob."""
        return len(self._files.globStatus(self._path.suffix(f"/{pattern}")))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, relative to this directory."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        ]

    def hand_over(self, pattern: str, path: str) -> None:
        """Move files matching a glob to another directory by rename, like an output committer."""
        target = Folder(self._spark, path)
        if target.full_path() == self.full_path():
            return
        target.create()
        for name in self.find(pattern):
            src, dst = (folder._path.suffix(f"/{name}") for folder in (self, target))
            if not self._files.rename(src, dst):
                raise OSError(f"Could not move {name} from {self.path} to {path}")

    def encloses(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.full_path()}/".startswith(f"{self.full_path()}/")

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_new(self) -> Callable[[], object]:
        """Create the directory, failing if it exists, and return a callback that deletes it.

        The callback is the only way to delete a directory, which protects pre-existing data.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        return lambda: self._files.delete(self._path, True)

    def create_temporary(self) -> Callable[[], object]:
        """Like ``create_new``, but also delete the directory when the application exits."""
        cleanup = self.create_new()
        self._files.deleteOnExit(self._path)
        return cleanup

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString().rstrip("/")
