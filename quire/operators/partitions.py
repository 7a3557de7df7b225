"""Repartitioning for inputs that are small on disk but expensive to process per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this many rows per task, a shuffle costs more than it saves.
MIN_TASK_ROWS = 2_000
_FILES_PER_CORE = 4


def repartition_for_parallelism(
    stored_df: DataFrame, *keys: str, min_task_rows: int = MIN_TASK_ROWS
) -> DataFrame:
    """Repartition a stored table if its scan would leave most cores idle.

    Spark cannot split a row group, and a date filter may prune the scan to a single file. Tables
    with many files are returned unchanged, without being scanned. ``keys`` must be nearly unique.
    """
    cores = stored_df.sparkSession.sparkContext.defaultParallelism
    if len(stored_df.inputFiles()) >= _FILES_PER_CORE * cores:
        return stored_df
    partition_sizes_df = stored_df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    num_partitions = min(cores, (total_rows or 0) // min_task_rows)
    if num_partitions < 2 or max_partition_rows <= 2 * total_rows / num_partitions:
        return stored_df
    return stored_df.repartition(num_partitions, *keys)
