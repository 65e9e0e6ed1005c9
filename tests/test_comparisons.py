"""Changes between landings, exact quantiles, version comparisons and the forest's features.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from raritas.operators.changes import row_changes, term_changes
from raritas.operators.metrics import compare_versions
from raritas.operators.quantiles import exact_quantiles
from raritas.plans import landings, metadata, monitoring


def test_quantiles_equal_percentile(spark):
    draw = random.Random(6)
    rows = [(draw.choice([0.1, 7.0, None, math.nan]), draw.paretovariate(0.2) * draw.choice([-1, 1]), i % 3, draw.random() * 1e-300,
             None, draw.choice([math.inf, -math.inf, 1e308, -1e308, 5.0])) for i in range(5001)]
    table = spark.createDataFrame(rows, "repeated double, skewed double, small int, tiny double, `no.thing` double, endless double").repartition(5)
    shares = [0, 0.001, 0.25, 0.5, 0.75, 0.999, 1]
    found = exact_quantiles(table, table.columns, shares)
    for i, c in enumerate(table.columns):
        own = sorted(r[i] for r in rows if r[i] is not None and not math.isnan(r[i]))
        if not own:
            assert found[c] == [None] * len(shares)
            continue
        low = [own[math.floor((len(own) - 1) * s)] for s in shares]
        high = [own[math.ceil((len(own) - 1) * s)] for s in shares]
        want = [a if a == b else a + (b - a) * ((len(own) - 1) * s % 1) for a, b, s in zip(low, high, shares)]
        assert np.allclose(found[c], want, rtol=1e-12, atol=0), c
    assert exact_quantiles(table.where("false"), ["small"]) == {"small": [None] * 3}


def test_changes_turn_one_landing_into_the_next(spark, sf001):
    before, after = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("earlier_metadata", "card_metadata"))
    changes = landings.metadata_changes(spark, sf001)
    kept = before.join(changes.where("change != 'added'"), "meta_id", "left_anti")
    again = kept.unionByName(after.join(changes.where("change != 'removed'"), "meta_id", "left_semi"))
    assert again.count() == after.count() and again.exceptAll(after).isEmpty()
    assert row_changes(after, after, "meta_id").isEmpty()


def test_changes_compare_null_safe(spark):
    schema = "id int, a double, b string"
    before = spark.createDataFrame([(1, math.nan, None), (2, 0.0, ""), (3, 1.0, "x"), (4, None, "x")], schema)
    after = spark.createDataFrame([(1, math.nan, None), (2, -0.0, None), (4, math.nan, "X"), (5, None, None)], schema)
    found = sorted(map(tuple, row_changes(before, after, "id").collect()))
    assert found == [(2, "changed", ["b"]), (3, "removed", []), (4, "changed", ["a", "b"]), (5, "added", [])]


def test_terms_replay_from_fetch_to_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    data = {("a", 1): ["x", "y", "y", None, ""], ("a", 3): ["Y", "x"], ("a", 2): [], ("b", 1): ["x"], ("b", 9): ["x"]}
    rows = [(c, day(n), terms) for (c, n), terms in data.items()]
    found = term_changes(spark.createDataFrame([*rows, rows[1]], "catalog string, fetched_at timestamp, data array<string>")).collect()
    assert {r.catalog for r in found} == {"a"}
    state = {"x", "y"}
    for n, was in ((2, 1), (3, 2)):
        own = [r for r in found if r.fetched_at == day(n)]
        assert all(r.previous_fetched_at == day(was) for r in own)
        state = state - {r.term for r in own if r.change == "removed"} | {r.term for r in own if r.change == "added"}
        assert state == {t for t in data["a", n] if t}


def test_trend_of_runs_without_accuracy_or_version(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, at, "a", 0.7, "PASSED"), (2, at, "a", None, "PASSED"), (3, at, "a", 0.6, "PASSED"), (4, at, None, math.nan, " passed "),
            (5, at, None, 0.9, "PASSED"), (6, at, None, 0.8, None)]
    spark.createDataFrame(rows, "run_id long, run_at timestamp, model_version string, accuracy double, test_status string").write.parquet(
        f"{scratch}/monitor_runs.parquet")
    found = {r.run_id: r for r in monitoring.accuracy_trend(spark, scratch).collect()}
    assert [found[i].run_number for i in range(1, 7)] == [1, 2, 3, 1, 2, 3]
    assert [found[i].accuracy_change and round(found[i].accuracy_change, 9) for i in range(1, 7)] == [None, None, -0.1, None, None, -0.1]
    assert [found[i].first_alert for i in range(1, 7)] == [False, True, False, True, False, False]


def test_versions_compare_without_joining_the_log(spark, sf001):
    found = monitoring.compare_model_versions(spark, sf001)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    one = spark.createDataFrame([(1, "a", 1, 1, 5)], "meta_id long, v string, t int, p int, at int")
    assert compare_versions(one, "meta_id", "v", "t", "p", "at").isEmpty()


def test_conflicts_report_the_ceiling(spark, sf001, monkeypatch, scratch):
    monkeypatch.setattr(metadata, "run_folder", lambda *_: f"{scratch}/conflicts")
    conflicts = metadata.label_conflicts(spark, sf001).collect()
    ceiling = spark.read.parquet(f"{scratch}/conflicts/ceiling").first()
    labelled, _ = metadata.labelled_rows(spark, sf001)
    assert ceiling.labelled_rows == labelled.count()
    lost = sum(r.rows - max(r.class_rows) for r in conflicts)
    assert ceiling.accuracy_ceiling == pytest.approx(1 - lost / ceiling.labelled_rows)
