"""Retraining, refreshed predictions, splits by card, and balanced classes."""

from __future__ import annotations

import numpy as np
import pytest
from raritas.ml import search
from raritas.operators.split import grouped_split
from raritas.plans.metadata import stratified_holdout_split
from raritas.sources.tables import read_table


@pytest.fixture
def own_tables(spark, sf001, scratch):
    """Copies of both landings: models kept for the tables themselves must not come from a test."""
    for name in ("card_metadata", "earlier_metadata"):
        read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("sizes", [[1, 9], [9, 1], [1, 1], [50, 3, 3, 3, 1], [2] * 40, [1, 30, 1, 30, 1]])
@pytest.mark.parametrize("seed", [1, 42])
def test_groups_stay_whole(spark, sizes, seed):
    rows = [(i * 100 + j, f"card {i}" if i else None) for i, size in enumerate(sizes) for j in range(size)]
    split = grouped_split(spark.createDataFrame(rows, "id long, card string"), "card", seed=seed)
    sides = {(r.card, r.split) for r in split.collect()}
    test = split.where("split = 'test'").count()
    assert len(sides) == len(sizes) and len({s for _, s in sides}) == 2
    assert abs(test - 0.3 * len(rows)) <= max(sizes)


def test_one_group_cannot_be_split(spark):
    with pytest.raises(ValueError):
        grouped_split(spark.createDataFrame([(1, "a"), (2, "a")], "id long, card string"), "card")
    with pytest.raises(ValueError):
        grouped_split(spark.createDataFrame([], "id long, card string"), "card")


def test_candidates_share_the_vectors_of_a_fold(spark, monkeypatch):
    made = []
    monkeypatch.setattr(search, "input_stages", lambda features, scaled, stages=search.input_stages: made.append(scaled) or stages(features, scaled))
    rows = spark.createDataFrame([(i, i % 2, float(i % 2), i // 2 % 5) for i in range(60)], "meta_id long, rarity_numeric int, cost double, fold int")
    cands = [search.Candidate(f"{family}{scaled}", family, scaled, {}) for family in ("decision_tree", "naive_bayes") for scaled in (False, True)]
    assert search.cross_validate(rows, ["cost"], cands) == [(c, 1.0) for c in cands]
    assert sorted(made) == [False] * 5 + [True] * 5
    with pytest.raises(ValueError):
        search.cross_validate(rows.where("fold < 4"), ["cost"], cands)
