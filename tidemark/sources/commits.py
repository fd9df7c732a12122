"""Commit lists: which folders make up a store.

A load writes its data into new folders and then records, in one small file, the full list of
folders now in force. Readers follow the latest list, so they never see a half-written load, and a
load that broke off is simply repeated. Folders are never written twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from tidemark.sources.tables import path_exists


class Commits:
    """The numbered lists of one store, in ``<root>/_commits``. One load runs at a time; a second one
    that finishes first makes the other fail."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, f"{root.rstrip('/')}/_commits"
        self._jvm = spark._jvm
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def latest(self) -> tuple[int, dict[str, str]]:
        """Number and content of the latest list: folder by name. A store that was never written has
        number 0; one whose lists are gone or unreadable is an error, never an empty store."""
        if not path_exists(self.spark, self.folder):
            return 0, {}
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(self.folder))]
        numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
        if not numbers:
            raise ValueError(f"{self.folder} holds no commit list")
        stream = self._files.open(self._path(f"{self.folder}/{max(numbers):08d}.json"))
        try:
            return max(numbers), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def record(self, number: int, folders: dict[str, str]) -> None:
        """Put ``folders`` in force as list ``number``. The file gets its name only once it is whole."""
        staged, final = self._path(f"{self.folder}-{uuid.uuid4().hex}"), self._path(f"{self.folder}/{number:08d}.json")
        stream = self._files.create(staged, False)
        stream.write(bytearray(json.dumps(folders).encode()))
        stream.close()
        self._files.mkdirs(self._path(self.folder))
        if self._files.exists(final) or not self._files.rename(staged, final):
            raise ValueError(f"another load has committed list {number} of {self.folder}")
