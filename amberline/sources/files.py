"""Small-file I/O through the Hadoop FileSystem API, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession

_TEXT_FILE = "content"
_CHUNK_BYTES = 4 << 20


class FileSystemClient:
    """Client for the Hadoop file systems available to a Spark application."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return `path` as a fully qualified URI, independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def subfolders(self, path: str) -> list[str]:
        fs, hadoop_path = self._locate(path)
        folders = (entry for entry in fs.listStatus(hadoop_path) if entry.isDirectory())
        return sorted(f"{path}/{folder.getPath().getName()}" for folder in folders)

    def has_subfolders(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return any(entry.isDirectory() for entry in fs.listStatus(hadoop_path))

    def create(self, path: str, content: bytes | memoryview) -> None:
        """Write a new file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            for offset in range(0, len(content), _CHUNK_BYTES):
                stream.write(bytes(content[offset : offset + _CHUNK_BYTES]))
        finally:
            stream.close()

    def read_text(self, folder: str) -> str:
        """Read the text that `create_text` wrote to `folder`."""
        fs, hadoop_path = self._locate(f"{folder}/{_TEXT_FILE}")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, text: str) -> None:
        """Atomically create a new folder containing `text`.

        With concurrent writers, one succeeds and the others get `FileExistsError`. This requires
        renaming a folder: on POSIX file systems, renaming a file would overwrite the existing one.
        """
        fs, target_path = self._locate(folder)
        staging_dir = f"{folder}.{uuid4().hex}.partial"
        self.create(f"{staging_dir}/{_TEXT_FILE}", text.encode())
        if fs.exists(target_path):
            raise FileExistsError(folder)
        fs.rename(self._path_class(staging_dir), target_path)
        if self.read_text(folder) != text:
            raise FileExistsError(folder)
