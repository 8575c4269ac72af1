"""File utilities for the sources, supporting any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

_HEAD_BYTES = (1 << 13, 1 << 22)


class FileHead(NamedTuple):
    """A file's metadata and its leading bytes, decompressed if necessary."""

    path: str
    size: int
    compressed: bool
    head: bytes


def read_file_heads(
    spark: SparkSession, paths: str | Sequence[str], pattern: re.Pattern
) -> list[FileHead]:
    """Read each file that Spark would load from ``paths``, up to the end of the ``pattern`` match.

    If the pattern does not match within 4 MB, all bytes read so far are returned.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)

    def read_head(uri: str) -> FileHead:
        path = path_class(unquote(uri))
        fs = path.getFileSystem(hadoop_conf)
        codec = codec_factory.getCodec(path)
        stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
        try:
            buffer = b""
            for size in _HEAD_BYTES:
                buffer += bytes(stream.readNBytes(size))
                if match := pattern.match(buffer):
                    break
        finally:
            stream.close()
        size = fs.getFileStatus(path).getLen()
        return FileHead(
            path.toString(), size, codec is not None, match[0] if match else buffer
        )

    input_files = spark.read.format("binaryFile").load(paths).inputFiles()
    with ThreadPoolExecutor() as pool:
        return list(pool.map(read_head, sorted(input_files)))


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A directory on HDFS, an object store or local disk. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(root).getFileSystem(hadoop_conf)
        self._root = (
            self._files.makeQualified(self._path_class(root)).toString().rstrip("/")
        )

    def path(self, relative_path: str = "") -> str:
        """Resolve a relative path to an absolute path under this directory."""
        return f"{self._root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._hadoop_path(relative_path))

    def create_folder(self, relative_path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path(relative_path))

    @contextmanager
    def passing_subfolder(self) -> Iterator[str]:
        """Yield the path of a temporary subdirectory that is deleted on exit."""
        temp_dir = f"passing-{uuid.uuid4().hex}"
        self.create_folder(temp_dir)
        try:
            yield self.path(temp_dir)
        finally:
            self._files.delete(self._hadoop_path(temp_dir), True)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._relative(status, pattern) for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last result of ``glob(pattern)`` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._relative(matches[-1], pattern) if matches else None

    def size(self, relative_path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(
            self._hadoop_path(relative_path)
        ).getLength()

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._hadoop_path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        parent, separator, _ = relative_path.rpartition("/")
        temp_path = f"{parent}{separator}.draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self._files.mkdirs(self._hadoop_path(target).getParent())
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"cannot rename {self.path(source)} to {self.path(target)}")

    def _hadoop_path(self, relative_path: str):
        return self._path_class(self.path(relative_path))

    def _matches(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(pattern)) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
