"""Tests for physical plan properties that matter at scale but are not visible in results."""

from __future__ import annotations

import re

import pytest

from quire.plans import extracts, ingest
from quire.queries import audits, catalogue, extents, inputs
from quire.queries.extracts import build_copies
from tests.support import executed_plan, settings


@pytest.fixture
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_dump_export_uses_one_scan_and_no_shuffle(spark, data_dir):
    plan = executed_plan(
        extracts.export_subset(ingest.filter_held_lines(inputs.dump(spark, data_dir)))
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_each_dump_line_is_validated_once(spark, data_dir):
    plan = executed_plan(ingest.classify_lines(inputs.dump(spark, data_dir)))
    assert plan.count("[012][0-9]{2}") == 1


def test_latest_extract_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(extents.largest_volumes(spark, data_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(snapshot_date", plan)
    assert (
        "struct<collection:string,idn:string,umfang:string,snapshot_date:date>" in plan
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_copy_line_context_avoids_collection_wide_window(
    spark, data_dir, as_on_a_cluster
):
    plan = executed_plan(build_copies(spark, data_dir))
    (window,) = re.findall(r"Window \[.*", plan)
    assert "_range" in window
    assert plan.count("Exchange") == 2


def test_titles_excluded_for_repeated_rows_are_not_aggregated(spark, data_dir):
    plan = executed_plan(audits.exclusion_reasons(spark, data_dir))
    assert "collect_list(struct(line_no" in plan
    assert "collect_list(struct(row_no" not in plan


def test_field_usage_shuffles_only_aggregates(spark, data_dir):
    plan = executed_plan(catalogue.field_usage(spark, data_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["tag"]
