"""Reports on changes to collections and copies across extract snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.arrays import matching_condition_names
from quire.functions.logic import is_true
from quire.functions.sketches import distinct_sketch
from quire.operators.joins import lookup
from quire.plans.archive import build_snapshot_calendar
from quire.schemas import COPY_KEY, COPY_STATE_COLUMNS

_COLLECTION_COPY_KEY = ("collection", *COPY_KEY)
_SNAPSHOT_KEY = ("collection", "snapshot_date")


def count_by_snapshot(extract_rows: DataFrame) -> DataFrame:
    """Count rows, titles and copies per snapshot, with the copy count delta from the previous one."""
    copies = extract_rows.groupBy(*_SNAPSHOT_KEY, *COPY_KEY).agg(
        F.count("*").alias("rows")
    )
    snapshot_counts = copies.groupBy(*_SNAPSHOT_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("idn").alias("title_count"),
        F.count("*").alias("copy_count"),
    )
    previous_count = F.lag("copy_count").over(
        Window.partitionBy("collection").orderBy("snapshot_date")
    )
    return snapshot_counts.withColumn(
        "copy_change", F.col("copy_count") - previous_count
    )


def estimate_distinct_counts(extract_rows: DataFrame) -> DataFrame:
    """Estimate distinct titles and copies per collection and quarter, with totals over both.

    The input is aggregated into HyperLogLog sketches once; totals are computed by merging them.
    """
    quarter = F.concat(F.year("snapshot_date"), F.lit("-Q"), F.quarter("snapshot_date"))
    sketches = extract_rows.groupBy("collection", quarter.alias("quarter")).agg(
        F.count("*").alias("rows"),
        distinct_sketch("idn").alias("titles"),
        distinct_sketch(*COPY_KEY).alias("copies"),
    )
    return sketches.cube("collection", "quarter").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("title_count"),
        F.hll_sketch_estimate(F.hll_union_agg("copies")).alias("copy_count"),
    )


def compute_collection_overlap(extract: DataFrame) -> DataFrame:
    """Count the titles and copies shared by each pair of collections.

    Titles and copies are pre-aggregated by the set of collections they belong to. Pairs are
    generated from those few sets, which avoids a row-level self-join.
    """

    def count_by_collection_set(*key_columns: str) -> DataFrame:
        members = F.sort_array(F.collect_set("collection")).alias("members")
        shared = extract.groupBy(*key_columns).agg(members).filter("size(members) > 1")
        return shared.groupBy("members").count()

    set_counts = (
        count_by_collection_set("idn")
        .selectExpr("members", "count AS titles", "0L AS copies")
        .unionByName(
            count_by_collection_set(*COPY_KEY).selectExpr(
                "members", "0L AS titles", "count AS copies"
            )
        )
    )
    return (
        set_counts.withColumn("collection_a", F.explode("members"))
        .withColumn("collection_b", F.explode("members"))
        .filter("collection_a < collection_b")
        .groupBy("collection_a", "collection_b")
        .agg(
            F.sum("titles").alias("shared_titles"),
            F.sum("copies").alias("shared_copies"),
        )
    )


def _build_state_timeline(extract_rows: DataFrame) -> DataFrame:
    """Return one row per copy and snapshot date with its current, previous and next state.

    ``before`` and ``after`` are null if the copy is absent from the collection's adjacent snapshot.
    Rows are deduplicated by taking the maximum ``state``, so each copy's window partition has at
    most one row per date.
    """
    states = extract_rows.groupBy(*_COLLECTION_COPY_KEY, "snapshot_date").agg(
        F.max(F.struct(*COPY_STATE_COLUMNS)).alias("state")
    )
    copy_window = Window.partitionBy(*_COLLECTION_COPY_KEY).orderBy("month")
    adjacent_states = {
        name: F.when(
            F.lead("month", offset).over(copy_window) == F.col("month") + offset,
            F.lead("state", offset).over(copy_window),
        )
        for name, offset in (("before", -1), ("after", 1))
    }
    return lookup(
        states, build_snapshot_calendar(extract_rows), _SNAPSHOT_KEY
    ).withColumns(adjacent_states)


def diff_snapshots(extract_rows: DataFrame) -> DataFrame:
    """Return the copies ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    old, new = F.col("old"), F.col("new")
    transitions = _build_state_timeline(extract_rows).selectExpr(
        *_COLLECTION_COPY_KEY,
        """stack(2,
             snapshot_date, previous_date, before, state,
             if(after IS NULL, next_date, NULL), snapshot_date, state, after
           ) AS (snapshot_date, previous_date, old, new)""",
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in COPY_STATE_COLUMNS}
    )
    return (
        transitions.dropna(subset=["snapshot_date", "previous_date"])
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change_type": change_type,
                "changed_columns": F.when(
                    change_type == "changed", F.array_join(changed_columns, ",")
                ),
                "old_signatur_a": old["signatur_a"],
                "new_signatur_a": new["signatur_a"],
            }
        )
        .drop("old", "new")
    )


def build_validity_periods(extract_rows: DataFrame) -> DataFrame:
    """Return one row per copy and run of consecutive snapshots with the same state (SCD Type 2).

    ``valid_to`` is the collection's first snapshot date after the run, or null for a current row.
    """
    state = F.col("state")
    boundaries = (
        _build_state_timeline(extract_rows)
        .withColumn("opens", ~is_true(state == F.col("before")))
        .withColumn("closes", ~is_true(state == F.col("after")))
        .filter("opens OR closes")
    )
    period_end = F.struct("month", "next_date")
    next_boundary = F.lead(period_end).over(
        Window.partitionBy(*_COLLECTION_COPY_KEY).orderBy("month")
    )
    return (
        boundaries.withColumn(
            "last", F.when(F.col("closes"), period_end).otherwise(next_boundary)
        )
        .filter("opens")
        .selectExpr(
            *_COLLECTION_COPY_KEY,
            "snapshot_date AS valid_from",
            "last.next_date AS valid_to",
            "bigint(last.month - month + 1) AS date_count",
            "state.*",
        )
    )
