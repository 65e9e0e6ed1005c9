"""Every job with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import raritas.plans as plans
from oracle import SQL_DIR, compare, oracle_sql

MODULES = [importlib.import_module(f"raritas.plans.{m.name}")
           for m in pkgutil.iter_modules(plans.__path__)]
MODULES.append(importlib.import_module("raritas.streaming.jobs"))
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, tables):
    root = f"{data_root}/{tables}"
    ok, message = compare(job(name)(spark, root), root, oracle_sql(name))
    assert ok, message
