"""Basic file operations for any file system that Spark can access."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `root`. Deletion is deliberately unsupported."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List the non-hidden entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def stamp(self, path: str) -> tuple[int, int, int]:
        """Return a fingerprint (mtime, file count, size) that changes when a file is rewritten or added to a directory."""
        status = self._system.getFileStatus(self._path(path))
        summary = self._system.getContentSummary(self._path(path))
        return status.getModificationTime(), summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file; fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory; fails if the target exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
