"""Path utilities for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def get_total_bytes(spark: SparkSession, uris: Collection[str]) -> int:
    """Return the total size of the files from ``DataFrame.inputFiles``, listing each parent directory once."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    names_by_dir = defaultdict(set)
    for directory, _, name in (uri.rpartition("/") for uri in uris):
        names_by_dir[directory].add(unquote(name))
    total_bytes = 0
    for directory, names in names_by_dir.items():
        path = hadoop_path(java_uri(f"{directory}/"))
        statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        total_bytes += sum(
            status.getLen()
            for status in statuses
            if status.getPath().getName() in names
        )
    return total_bytes


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsc.hadoopConfiguration()
        raw_path = self._hadoop.fs.Path(str(path))
        self._fs = raw_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(raw_path)
        if self._path.toUri().getScheme() == "file":
            # Use the raw file system because the default one writes a checksum file next to every file.
            self._fs = self._hadoop.fs.FileSystem.getLocal(
                self._conf
            ).getRawFileSystem()

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def join(self, header: str, parts: list[SharedPath]) -> None:
        """Create this file by concatenating a UTF-8 header and ``parts``. The part files may be removed.

        HDFS concatenates their blocks without copying data. Other file systems copy through a fixed-size buffer.
        """
        paths = [
            part._path for part in parts if self._fs.getFileStatus(part._path).getLen()
        ]
        supports_concat = self._fs.getUri().getScheme() == "hdfs"
        with closing(self._fs.create(self._path, False)) as sink:
            sink.write(bytearray(header.encode()))
            for path in [] if supports_concat else paths:
                with closing(self._fs.open(path)) as source:
                    self._hadoop.io.IOUtils.copyBytes(source, sink, _COPY_BUFFER_BYTES)
        if supports_concat and paths:
            self._fs.concat(self._path, self._array(self._hadoop.fs.Path, paths))

    def rename_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, overwriting a file or empty directory, atomically where supported."""
        is_local = self._fs.getUri().getScheme() == "file"
        # Unlike the raw file system, LocalFileSystem leaves no stale checksum file next to the target.
        if is_local and self._hadoop.fs.LocalFileSystem(self._fs).rename(
            self._path, target._path
        ):
            return
        rename_enum = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(
            self._path.toUri(), self._conf
        )
        context.rename(
            self._path, target._path, self._array(rename_enum, [rename_enum.OVERWRITE])
        )

    @contextmanager
    def temporary_folder(self, keep_on_failure: bool = False) -> Iterator[SharedPath]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self._new_folder()
        skip_cleanup = keep_on_failure
        try:
            yield temp_dir
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._fs.delete(temp_dir._path, True)

    def folder_until_exit(self) -> SharedPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    def _new_folder(self) -> SharedPath:
        staging_dir = self / f"staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(staging_dir._path)
        return staging_dir

    def _array(self, java_class, items: list):
        array = self._spark.sparkContext._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
