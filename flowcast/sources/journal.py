"""A commit log of sequentially numbered JSON records."""

import json
from typing import Any

from pyspark.sql import SparkSession

from flowcast.sources import filesystem


class CommitLog:
    """A folder of records ``1.json``, ``2.json``, ... where the latest holds the current state.

    Records are immutable and written atomically. Jobs write their data first and commit a record
    last, so partial output from an interrupted job is never referenced.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._number = 0
        self._record: Any = None

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version}.json"

    def latest(self) -> Any:
        """Return the latest record, or None if the log is empty."""
        version, stride = self._number, 1
        while stride:
            if filesystem.exists(self._spark, self._path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._number:
            self._record = json.loads(
                filesystem.read_text(self._spark, self._path(version))
            )
            self._number = version
        return self._record

    def append(self, record: Any) -> None:
        """Append a record after the last one read. Raise if another writer has committed since."""
        filesystem.create_text_atomically(
            self._spark, self._path(self._number + 1), json.dumps(record)
        )
        self._number += 1
        self._record = record
