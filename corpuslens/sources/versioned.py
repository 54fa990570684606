"""Tables that are replaced by writing a new version beside the old one.

A version is a folder ``v<number>-<id>`` under the table's root, valid once
Spark has written its ``_SUCCESS`` marker.  Readers take the highest valid
number.  A job never deletes an earlier version, so a rerun or a replayed
batch only ever adds a folder, and a crash mid-write leaves the previous
version current.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from corpuslens.sources import fs

_VERSION = re.compile(r"^v(\d{12})-([0-9a-f]+)$")


class VersionedTable:
    """A Parquet table at ``root`` whose current content is its newest version."""

    def __init__(self, root: str):
        self.root = root

    def _versions(self) -> list[tuple[int, int, str]]:
        found = []
        for name, path, is_dir, mtime in fs.list_dir(self.root):
            m = _VERSION.match(name)
            if m and is_dir and fs.exists(f"{path}/_SUCCESS"):
                found.append((int(m.group(1)), mtime, path))
        return sorted(found)

    def latest_number(self) -> int | None:
        v = self._versions()
        return v[-1][0] if v else None

    def latest_path(self, before: int | None = None) -> str | None:
        """Path of the newest valid version, or of the newest below ``before``."""
        v = [x for x in self._versions() if before is None or x[0] < before]
        return v[-1][2] if v else None

    def read(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        path = self.latest_path(before)
        if path is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def read_all(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """All versions together (or those below ``before``), for tables whose every version
        adds rows.  Of a number that was written again, the newest folder counts."""
        paths = {number: path for number, _, path in self._versions() if before is None or number < before}
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths.values())

    def write(self, df: DataFrame, number: int | None = None) -> str:
        """Write ``df`` as version ``number`` (default: one above the newest)."""
        if number is None:
            last = self.latest_number()
            number = 0 if last is None else last + 1
        path = f"{self.root.rstrip('/')}/v{number:012d}-{uuid.uuid4().hex[:8]}"
        # Every version stays, so that it is worth the closer compression.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path
