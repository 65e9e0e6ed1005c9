"""Raw printings to predictions in one job."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from raritas.plans import assets, end_to_end
from raritas.sources.tables import read_table


def test_classes_of_one_row_are_set_aside(spark):
    """Made-up rows: a class of ten, one of two, one of one, and two without a label."""
    labels = [0] * 10 + [1, 1, 2, None, None]
    table = spark.createDataFrame([(f"p{i}", label) for i, label in enumerate(labels)], "meta_id string, rarity_numeric int")
    found = Counter((r.rarity_numeric, r.split) for r in end_to_end.split_known_classes(table).collect())
    assert found == {(0, "train"): 7, (0, "test"): 3, (1, "train"): 1, (1, "test"): 1, (2, None): 1, (None, None): 2}


def test_every_step_is_written(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(end_to_end, "run_folder", lambda *_: f"{scratch}/run")
    monkeypatch.setattr(end_to_end.rm, "FOREST", dict(end_to_end.rm.FOREST, numTrees=15, maxDepth=8))
    found = end_to_end.predict_rarity_from_raw(spark, sf001)
    assert found.dtypes == [("print_id", "string"), ("rarity_numeric", "int"), ("split", "string"), ("prediction", "int")]
    assert found.count() == found.select("print_id").distinct().count() > 0
    assert found.where("prediction is null or prediction not between 0 and 5").isEmpty()
    test = found.where("split = 'test'")
    right = test.where("prediction = rarity_numeric").count()
    assert right > test.groupBy("rarity_numeric").count().agg(F.max("count")).first()[0]
    kept = {t: spark.read.parquet(f"{scratch}/run/{t}") for t in ("metadata", "quarantine", "split", "report/summary")}
    assert kept["split"].count() == found.count() <= kept["metadata"].count()
    assert kept["quarantine"].where("reject_reason is null").isEmpty()
    assert spark.read.json(f"{scratch}/run/model/vocabulary").count() > 0
    assert Path(f"{scratch}/run/alerts").exists() == (right / test.count() < 0.65)


def test_metadata_is_that_of_the_metadata_job(spark, sf001, scratch):
    rejected = assets.validate_card_records(spark, sf001).where("reject_reason is not null").select("print_id")
    meta = assets.write_card_metadata(spark, sf001, f"{scratch}/metadata")
    assert meta.join(rejected, "print_id").isEmpty()
    assert meta.join(read_table(spark, sf001, "card_printings").select("print_id").distinct(), "print_id").count() == meta.count()
