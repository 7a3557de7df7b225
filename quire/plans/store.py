"""Change detection and upserts for the stored catalogue.

The store is bucketed by ``idn``, so a merge or a lookup shuffles only the other side of the join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.dump_format import (
    FIELD_END,
    SUBFIELD_START,
    parse_fields,
    record_id,
)
from quire.functions.text import nfc
from quire.operators.columns import with_columns_no_pushdown
from quire.operators.groups import last_per_key
from quire.plans.ingest import (
    RECORDS,
    REJECTS,
    filter_valid_lines,
    with_record_id,
    with_reject_reason,
)
from quire.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from quire.sources.files import Location
from quire.sources.outputs import store
from quire.sources.versions import VersionedTable

# Each merge doubles the bucket count until the existing data averages at most this size per bucket.
MAX_BUCKET_BYTES = 512 << 20

_FIELDS_TYPE = schemas.RECORDS["fields"].dataType.simpleString()
_STORED_SCHEMA = f"idn string, fields {_FIELDS_TYPE}, outcome string, line_no bigint"
_REJECTED_SCHEMA = "line_no bigint, line binary, reason string"


def _field_digest(tag: Column, text: Column) -> Column:
    return F.struct(tag.alias("tag"), F.xxhash64(nfc(text)).alias("content"))


def _dump_line_digests(line: Column) -> Column:
    """Return the tag and a 64-bit hash of each field in a dump line, without parsing subfields."""
    field_texts = F.array_remove(F.split(line.cast("string"), FIELD_END), "")
    return F.transform(
        field_texts, lambda text: _field_digest(F.substring(text, 1, 4), text)
    )


def _stored_digests() -> Column:
    """Return the tag and a 64-bit hash of each tagged field in a stored record."""

    def serialize_field(field: Column) -> Column:
        # Subfields that the dump format cannot represent get a sentinel that no dump field matches.
        def serialize_subfield(subfield: Column) -> Column:
            code, value = subfield["code"], subfield["value"]
            is_serializable = (F.octet_length(code) == 1) & ~value.contains(
                SUBFIELD_START
            )
            return F.when(is_serializable, F.concat(code, value)).otherwise(FIELD_END)

        header = F.concat(
            F.concat_ws("/", field["tag"], field["occurrence"]), F.lit(" ")
        )
        return F.concat_ws(
            SUBFIELD_START, header, F.transform(field["subfields"], serialize_subfield)
        )

    digests = F.zip_with(
        "fields.tag", F.transform("fields", serialize_field), _field_digest
    )
    return F.filter(digests, lambda digest: digest["tag"].isNotNull())


def compare_with_dump(stored_df: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Return the ``new``, ``withdrawn`` and ``changed`` records, with the tags that changed.

    Dump lines are deduplicated by id, keeping the last. Differences in Unicode normalization and
    in the order of fields with different tags are ignored. Field contents are hashed before the
    shuffle.
    """
    old, new = F.col("old"), F.col("new")
    existing_df = stored_df.select("idn", _stored_digests().alias("old"))
    incoming_df = with_record_id(filter_valid_lines(dump_lines)).select(
        "idn", "line_no", _dump_line_digests(F.col("line")).alias("new")
    )

    def has_changed(tag: Column) -> Column:
        def filter_by_tag(digests: Column) -> Column:
            return F.filter(digests, lambda digest: digest["tag"] == tag)

        return filter_by_tag(old) != filter_by_tag(new)

    changed_tags = F.filter(
        F.sort_array(F.array_union(old["tag"], new["tag"])), has_changed
    )
    joined_df = existing_df.join(
        last_per_key(incoming_df, ["idn"], "line_no"), "idn", "full"
    )
    change_type = (
        F.when(old.isNull(), "new").when(new.isNull(), "withdrawn").otherwise("changed")
    )
    return (
        with_columns_no_pushdown(
            joined_df.filter(~old.eqNullSafe(new)),
            changed_tags=F.array_join(changed_tags, ","),
        )
        .filter("changed_tags IS DISTINCT FROM ''")
        .select("idn", change_type.alias("change_type"), "changed_tags")
    )


def _upsert_dump(
    stored_df: DataFrame, dump_lines: DataFrame, buckets: int
) -> DataFrame:
    """Return the merged records and the malformed lines, distinguished by ``destination``.

    ``outcome`` is relative to the store's initial catalogue, which makes the merge idempotent.
    Lines are shuffled as raw text and parsed after the join. Malformed lines get a synthetic join
    key that cannot match any record, so the dump is read only once.
    """
    text = F.col("line").cast("string")
    is_valid = F.isnull("reason")
    lines_df = with_reject_reason(dump_lines).withColumn(
        "idn", F.when(is_valid, record_id(text))
    )
    join_key = F.coalesce(nfc(F.col("idn")), F.concat(F.lit(FIELD_END), "line_no"))
    latest_df = last_per_key(lines_df.withColumn("idn", join_key), ["idn"], "line_no")
    incoming_df = latest_df.repartition(buckets, "idn").withColumnRenamed(
        "line_no", "new_line_no"
    )
    joined_df = stored_df.join(incoming_df, "idn", "full")
    outcome = F.coalesce("outcome", F.lit("inserted"))
    replaces_original = F.isnotnull("line") & (outcome == "kept")
    return joined_df.select(
        "idn",
        F.when(is_valid, F.coalesce(parse_fields(text), "fields")).alias("fields"),
        F.when(replaces_original, "replaced").otherwise(outcome).alias("outcome"),
        F.coalesce("new_line_no", "line_no").alias("line_no"),
        F.when(~is_valid, F.col("line")).alias("line"),
        "reason",
        F.when(is_valid, RECORDS).otherwise(REJECTS).alias("destination"),
    )


def _open_versioned_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/records")


def _read_destination(destination: str, table: Location, schema: str) -> DataFrame:
    df = table.spark.read.schema(f"{schema}, destination string").parquet(table.path)
    return df.filter(F.col("destination") == destination).drop("destination")


def _read_records(table: Location) -> tuple[DataFrame, int | None]:
    """Return the records of one table version and their bucket count, or None if unbucketed."""
    folder = table / f"destination={RECORDS}"
    buckets = get_bucket_count(table)
    if buckets and folder.exists():
        return read_bucketed(folder, _STORED_SCHEMA, "idn", buckets), buckets
    return _read_destination(RECORDS, table, _STORED_SCHEMA), None


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by the last completed merge."""
    return _read_records(_open_versioned_table(spark, folder).location())[0]


def look_up_records(ids: DataFrame, folder: str) -> DataFrame:
    """Left join ``ids`` to the stored records on ``idn``, which must be unique in ``ids``."""
    records_df, buckets = _read_records(
        _open_versioned_table(ids.sparkSession, folder).location()
    )
    return (ids.repartition(buckets, "idn") if buckets else ids).join(
        records_df, "idn", "left"
    )


def _load_merge_base(
    table: VersionedTable, initial: DataFrame
) -> tuple[DataFrame, int]:
    """Return the next merge's base records and target bucket count, partitioned to match."""
    if table.version() < 0:
        stored_df = initial.selectExpr(
            "idn", "fields", "'kept' AS outcome", "bigint(NULL) AS line_no"
        )
        current_buckets, size_bytes = None, 0
    else:
        (stored_df, current_buckets), size_bytes = (
            _read_records(table.location()),
            table.size(),
        )
    buckets = current_buckets or int(
        table.spark.conf.get("spark.sql.shuffle.partitions")
    )
    while size_bytes > buckets * MAX_BUCKET_BYTES:
        buckets *= 2
    return (
        stored_df
        if buckets == current_buckets
        else stored_df.repartition(buckets, "idn")
    ), buckets


def merge_dump(dump_lines: DataFrame, folder: str, initial: DataFrame) -> DataFrame:
    """Upsert the last valid line for each id and return the updated store.

    The first merge starts from the ``initial`` records, with one bucket per shuffle partition.
    Malformed lines go to ``rejects``. Readers see the previous version until the merge completes.
    """
    table = _open_versioned_table(dump_lines.sparkSession, folder)
    stored_df, buckets = _load_merge_base(table, initial)
    writer = partial(
        write_bucketed, key="idn", buckets=buckets, partition_by="destination"
    )
    table.write(_upsert_dump(stored_df, dump_lines, buckets), writer=writer)
    store(
        _read_destination(REJECTS, table.location(), _REJECTED_SCHEMA),
        f"{folder}/rejects",
    )
    return read_store(table.spark, folder)
