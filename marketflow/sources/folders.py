"""Hadoop file system operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path. No operation deletes data."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry exists and is a regular file."""
        return self._files.isFile(self._entry(name))

    def names(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._entry(name)) if self.has(name) else []
        return [status.getPath().getName() for status in statuses]

    def last(self, pattern: str) -> str | None:
        """Return the base name of the lexicographically last glob match, or None if nothing matches."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, target_path: str) -> None:
        """Atomically rename a staged file or directory to `target_path`, failing if the target exists."""
        self._files.mkdirs(self._entry(target_path).getParent())
        if self.has(target_path) or not self._files.rename(
            self._entry(staging_path), self._entry(target_path)
        ):
            raise FileExistsError(
                f"Another writer has already published {self.path(target_path)}."
            )

    def merge(self, staging_path: str, target_path: str) -> None:
        """Recursively move the remaining contents of `staging_path` into `target_path`, keeping existing entries."""
        if self.has(target_path) and not self.is_file(target_path):
            for entry in self.names(staging_path):
                self.merge(f"{staging_path}/{entry}", f"{target_path}/{entry}")
        elif self.has(staging_path):
            self.publish(staging_path, target_path)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
