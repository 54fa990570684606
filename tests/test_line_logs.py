"""What the logs of incremental jobs hold, and what a batch reads of them."""

from __future__ import annotations

import datetime as dt
from corpuslens.sources.versioned import VersionedTable
from tests.helpers import T0

LATER = T0 + dt.timedelta(hours=1)


def test_versions_are_compressed_closely(spark, tmp_path):
    path = VersionedTable(str(tmp_path / "t")).write(spark.range(3))
    files = [f.name for f in (tmp_path / "t").glob("v*/*.parquet")]
    assert path and files and all(name.endswith(".zstd.parquet") for name in files)
