"""File operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RENAME_THREADS = 8


def literal(path: str) -> str:
    """Escape glob characters in a path for readers that expand patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def is_hidden(path: str) -> bool:
    """Return whether Spark would skip the file or folder when listing its parent."""
    return basename(path).startswith((".", "_"))


class Files:
    """Hadoop FileSystem wrapper for file operations other than DataFrame reads and writes."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def require_absent(self, path: str) -> None:
        """Fail fast if an output path already exists."""
        if self.exists(path):
            raise FileExistsError(f"Output path already exists: {path}")

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths matching a glob pattern, sorted by name."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def walk(self, path: str) -> Iterator[str]:
        """Recursively yield the files at or under a path, skipping hidden files and folders."""
        fs, hadoop_path = self._locate(path)
        for status in fs.listStatus(hadoop_path):
            child = status.getPath().toString()
            if not is_hidden(child):
                yield from self.walk(child) if status.isDirectory() else (child,)

    def make_folder(self, path: str, temporary: bool = False) -> None:
        """Create a folder. A temporary folder must not exist yet and is deleted on JVM exit."""
        fs, hadoop_path = self._locate(path)
        if temporary:
            self.require_absent(path)
        fs.mkdirs(hadoop_path)
        if temporary:
            fs.deleteOnExit(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"Output path already exists: {target}")
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"Could not rename {source} to {target}")

    def rename_all(self, renames: Mapping[str, str]) -> None:
        """Rename each source to its target, using a thread pool because renames are I/O-bound."""
        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(pool.map(self.rename, renames.keys(), renames.values()))

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically."""
        staging_path = self._beside(path, "draft")
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(staging_path, path)

    @contextmanager
    def publishing(self, path: str, replace: bool = False) -> Iterator[str]:
        """Yield a hidden staging folder and rename it to ``path`` on success.

        With ``replace``, existing output is moved to a sibling backup, ``.NAME.replaced-ID``.
        Only the staging folder is ever deleted, and only if the ``with`` block raises.
        """
        if not replace:
            self.require_absent(path)
        staging_path = self._beside(path, "draft")
        self.make_folder(staging_path)
        try:
            yield staging_path
        except Exception:
            fs, hadoop_path = self._locate(staging_path)
            fs.delete(hadoop_path, True)
            raise
        if replace and self.exists(path):
            self.rename(path, self._beside(path, "replaced"))
        self.rename(staging_path, path)

    def _beside(self, path: str, label: str) -> str:
        fs, hadoop_path = self._locate(path)
        hadoop_path = fs.makeQualified(hadoop_path)
        name = f".{hadoop_path.getName()}.{label}-{uuid.uuid4().hex}"
        return self._path_class(hadoop_path.getParent(), name).toString()
