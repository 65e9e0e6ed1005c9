"""Ranked documents against scoring every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from raritas.llm import lexical_search
from raritas.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, size = len(held), sum(sum(c.values()) for _, c in held)
    found = []
    for item in {i for i, _ in items if i is not None}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc, own in held:
            m = 10 + 90 * sum(own.values()) * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for _, o in held) + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in asked if t in own)
            if score:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(8)
    words = [f"t{int(draw.paretovariate(0.7))}" for _ in range(3000)] + ["Über", "naïve", "漢字", "x²"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 40, 200])))) for i in range(150)]
    docs += [(200, docs[3][1]), (201, docs[3][1]), (202, None), (203, ""), (204, " -- "), (None, docs[3][1]), (205, "t1 " * 300_000 + "ÜBER")]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(20)] + [(50, docs[3][1]), (51, "absent"), (52, None), (None, "t1"), (0, "Über t2"), (53, "T1;t1")]
    return docs, items


@pytest.mark.parametrize("chunk_docs, queries", [(2048, 2000), (7, 5)])
def test_matches_scoring_every_document(spark, corpus, monkeypatch, chunk_docs, queries):
    monkeypatch.setattr(lexical_search, "CHUNK_DOCS", chunk_docs)
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in corpus[0]], "doc_id long, text string, score string, rank string")
    items = spark.createDataFrame(corpus[1], "item_id int, text string")
    found = rank_documents(docs.repartition(3), items, k=4)
    assert found.dtypes == [("item_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == by_hand(*corpus, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert [r.doc_id for r in rank_documents(docs, items).collect()] == [1]
    for none in (rank_documents(docs.where("false"), items), rank_documents(docs, items.where("false"))):
        assert none.columns == ["item_id", "rank", "doc_id", "score"] and none.isEmpty()
