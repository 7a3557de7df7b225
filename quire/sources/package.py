"""Distribute this package to the Python workers."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from quire.sources.files import Location
from quire.sources.scratch import scratch_path


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, even if it is not installed on the executors."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{scratch_path(spark, 'package')}.zip")
    target.create(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri())
