"""Physical plans keep work in the JVM and read only the columns they need."""

from __future__ import annotations

import re

import pytest

from raritas.plans import assets, explore, metadata, monitoring, printings, sheets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    printings.latest_card_printings, printings.tag_type_lines, printings.card_text_metrics,
    assets.image_asset_manifest, assets.resolve_image_paths, assets.pending_image_fetches,
    assets.orphan_image_files, assets.fetch_retry_backlog, metadata.prepare_card_features,
    metadata.stratified_holdout_split, metadata.rarity_split_summary, metadata.indicator_totals,
    explore.describe_numeric_features, explore.column_profile, explore.box_plot_stats,
    monitoring.classification_report, monitoring.quality_gate, sheets.read_published_sheet,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*)", plan)


@pytest.fixture
def full_metadata(spark):
    """Plan strings with untruncated read schemas."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


def test_tagging_scans_only_type_lines(spark, sf001, full_metadata):
    schemas = _read_schemas(plan_of(printings.tag_type_lines(spark, sf001)))
    printing_scans = [s for s in schemas if "print_id" in s]
    assert printing_scans and all("oracle_text" not in s and "card_faces" not in s
                                  for s in printing_scans)


def test_manifest_scans_face_names_and_uris_only(spark, sf001, full_metadata):
    schemas = _read_schemas(plan_of(assets.image_asset_manifest(spark, sf001)))
    printing_scans = [s for s in schemas if "print_id" in s]
    assert printing_scans and all("card_faces:array<struct<name:string,image_uris:" in s
                                  and "oracle_text" not in s for s in printing_scans)


def test_split_never_windows_a_whole_class(spark, sf001):
    plan = plan_of(metadata.stratified_holdout_split(spark, sf001))
    for spec in re.findall(r"Window \[[^\n]*", plan):
        if "row_number" in spec:
            assert "_bucket" in spec, spec
