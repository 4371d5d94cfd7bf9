"""Directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

import posixpath
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``location``, using the session's config and credentials.

    Never overwrites existing paths, and only deletes paths created by this instance.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_paths: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's non-hidden entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def fresh_path(self, folder: str, prefix: str = "_draft") -> str:
        """Return a unique path in ``folder``. Readers skip names that start with an underscore."""
        path = f"{folder}/{prefix}-{uuid4().hex}"
        self._own_paths.add(path)
        return path

    def passing_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder, deleted on application exit unless discarded earlier."""
        folder = self.fresh_path(parent, prefix)
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def publish(self, staging_path: str, path: str) -> None:
        """Commit a fully written staging path, or a direct child of one, with a single rename."""
        self._require_own(staging_path)
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(posixpath.dirname(path))
        if not self._system.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"could not rename {staging_path} to {path}")
        self._own_paths.discard(staging_path)
        self._own_paths.add(path)

    def publish_table(self, table: pa.Table, path: str) -> None:
        """Commit a small table (e.g. a model or score) as one Parquet file, without a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, use_dictionary=False)
        staging_path = self.fresh_path(posixpath.dirname(path))
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(buffer.getvalue().to_pybytes())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def discard(self, path: str) -> None:
        self._require_own(path)
        self._system.delete(self._path(path), True)
        self._system.cancelDeleteOnExit(self._path(path))
        self._own_paths.discard(path)

    def _require_own(self, path: str) -> None:
        if self._own_paths.isdisjoint({path, posixpath.dirname(path)}):
            raise PermissionError(f"{path} was not made by this run")
