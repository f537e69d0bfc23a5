"""Numbered versions of a small JSON text beside a table's files.

A version is written under another name and renamed, so readers see it whole or
not at all. Renaming onto a version that exists fails: of two writers that
start from the same one, the second learns that it must look again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class WriteConflict(RuntimeError):
    """Another writer committed the next version first."""


class Manifest:
    """The versions in ``folder``, which any Hadoop file system may hold."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.folder = self.jvm.org.apache.hadoop.fs.Path(folder)
        self.files = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.folder, name)

    def latest(self) -> tuple[int, dict] | None:
        """Number and content of the newest version, or None when there is none."""
        if not self.files.exists(self.folder):
            return None
        names = [status.getPath().getName() for status in self.files.listStatus(self.folder)]
        newest = max((name for name in names if name.endswith(".json")), default=None)
        if newest is None:
            return None
        stream = self.files.open(self._path(newest))
        try:
            return int(newest[:-5]), json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, number: int, content: dict) -> None:
        """Adds version ``number``; raises :class:`WriteConflict` if it exists."""
        staged, final = self._path(f"_{uuid.uuid4().hex}"), self._path(f"{number:012d}.json")
        stream = self.files.create(staged, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.files.exists(final) or not self.files.rename(staged, final):
            self.files.delete(staged, False)
            raise WriteConflict(f"version {number} of {self.folder} exists")

    def exists(self, path: str) -> bool:
        """Whether a file or folder is there, also one that Spark's readers skip."""
        return self.files.exists(self.jvm.org.apache.hadoop.fs.Path(path))

    def subfolders(self, folder: str) -> list[str]:
        """Names of the folders directly below ``folder``."""
        return [status.getPath().getName() for status in self.files.listStatus(self.jvm.org.apache.hadoop.fs.Path(folder)) if status.isDirectory()]
