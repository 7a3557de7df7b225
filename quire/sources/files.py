"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession

# Writer options that disable the hidden checksum sidecar for local files. Other file systems keep
# their own integrity checks.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Name prefix for files and directories that are still being written. Readers skip them.
TEMP_PREFIX = ".quire-"


@cache
def _hadoop_class(jvm, name: str):
    return getattr(jvm, f"org.apache.hadoop.{name}")


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self, name: str):
        return _hadoop_class(self.spark._jvm, name)

    def _resolve(self):
        path = self._hadoop("fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def absolute(self) -> str:
        """Like ``uri``, but without percent-encoding."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def _entries(self) -> Iterator:
        fs, path = self._resolve()
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next()

    def names(self) -> Iterator[str]:
        """Lazily yield the entry names in this directory, or nothing if it does not exist."""
        if self.exists():
            yield from (entry.getPath().getName() for entry in self._entries())

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted entry names in this directory that match a glob pattern."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        glob_filter = self._hadoop("fs.GlobFilter")(pattern)
        return sorted(
            entry.getPath().getName() for entry in fs.listStatus(path, glob_filter)
        )

    def count(self, pattern: str = "*") -> int:
        """Count the entries that match a glob pattern without fetching their names from the JVM."""
        fs, path = self._resolve()
        return len(fs.listStatus(path, self._hadoop("fs.GlobFilter")(pattern)))

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def data_files(self) -> Iterator[Location]:
        """Yield this file, or the files Spark would read in this directory, skipping empty ones."""
        for entry in self._entries():
            path = entry.getPath().toString()
            if path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from Location(self.spark, path).data_files()
            elif entry.getLen():
                yield Location(self.spark, path)

    def data_file(self) -> Location | None:
        """Return an arbitrary file from ``data_files``, or None if there are none."""
        return next(self.data_files(), None)

    def holds_parquet(self) -> bool:
        """Return whether this is a Parquet file, or a directory or glob pattern of such files."""
        if self.path.endswith(".parquet"):
            return True
        file = self.data_file() if self.exists() else None
        return file is not None and file.path.endswith(".parquet")

    def head(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of this file, decompressing it based on its extension."""
        fs, path = self._resolve()
        codec_factory = self._hadoop("io.compress.CompressionCodecFactory")
        codec = codec_factory(fs.getConf()).getCodec(path)
        stream = (
            fs.open(path) if codec is None else codec.createInputStream(fs.open(path))
        )
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file. It has no content, so readers can never see a partial write."""
        fs, path = self._resolve()
        fs.create(path).close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read the entire content of a small file."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write(self, content: bytes, replace: bool = True) -> None:
        """Write a small file atomically, so that readers never see a partial write."""
        with Location(self.spark, self.path.rpartition("/")[0]).workspace() as temp_dir:
            (temp_dir / "content").create(content)
            (temp_dir / "content").move_to(self, replace)

    def _link_to(self, target: Location) -> bool:
        """Create a hard link to this local file at ``target``. Return False if unsupported.

        A local rename overwrites its target, whereas only one concurrent link to it can succeed.
        """
        (fs, path), (_, link) = self._resolve(), target._resolve()
        if fs.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                *(
                    fs.makeQualified(hadoop_path).toUri().getPath()
                    for hadoop_path in (path, link)
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def move_to(self, target: Location, replace: bool = True) -> None:
        """Rename this file, atomically if the file system allows. Never overwrites a directory.

        With ``replace=False``, a local file is hard-linked instead, so the source path remains
        until its workspace is removed.
        """
        (fs, path), (_, destination) = self._resolve(), target._resolve()
        if fs.exists(destination) and not (replace and fs.isFile(destination)):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not replace and self._link_to(target):
            return
        if fs.getUri().getScheme() == "file":
            # Bypass the default checksum layer, whose two-step rename is not atomic.
            raw_fs = self._hadoop("fs.RawLocalFileSystem")()
            raw_fs.initialize(fs.getUri(), fs.getConf())
            fs = raw_fs
        if not fs.rename(path, destination):
            if not replace:
                raise FileExistsError(target.path)
            self._rename_over(target)

    def _rename_over(self, target: Location) -> None:
        """Rename with the explicit overwrite option that file systems such as HDFS require."""
        (fs, path), rename_enum = self._resolve(), self._hadoop("fs.Options").Rename
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(path, target._resolve()[1], options)

    @contextmanager
    def workspace(self) -> Iterator[Location]:
        """Yield a new hidden subdirectory, then delete it and any remaining contents on exit."""
        temp_dir = self / f"{TEMP_PREFIX}{uuid.uuid4().hex}"
        temp_dir.make_temporary_folder()
        try:
            yield temp_dir
        finally:
            temp_dir.remove_temporary_folder()

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove_temporary_folder(self) -> None:
        """Delete a temporary directory created by this application without waiting for exit."""
        fs, path = self._resolve()
        fs.delete(path, True)
