"""Success markers for detecting that a step has already completed with identical inputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quire.operators.columns import union_by_name
from quire.sources.files import Location


def state_digest(state: object) -> str:
    """Hash a step's state. Its ``repr`` must capture everything the step depends on."""
    return hashlib.sha256(repr(state).encode()).hexdigest()[:32]


def success_marker(folder: Location, state: object) -> Location:
    """Return the marker location for ``state``, in an output folder the step fully overwrites."""
    return folder / f"_done-{state_digest(state)}"


def rows_digest(*columns: str) -> Column:
    """Build an order-independent checksum aggregate that detects changed and duplicate rows."""
    return F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(28, 0)"))


def digest_file_metadata(spark: SparkSession, *paths: str) -> dict[str, object]:
    """Hash the file names, sizes and modification times per path, without reading file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = union_by_name(
        reader.load(path).withColumn("given", F.lit(path)) for path in paths
    )
    digests_df = files_df.groupBy("given").agg(
        rows_digest("path", "length", "modificationTime")
    )
    return dict.fromkeys(paths) | dict(digests_df.collect())
