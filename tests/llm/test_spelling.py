"""Spelling variants against comparing all pairs of words.  All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from raritas.llm import spelling
from raritas.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])
    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


def test_pairs_of_one_length_and_the_next():
    words, longer = ["aab", "abb", "bbb"], ["aabb", "abab", "bbbb"]
    a, b = near_words(words, longer, True)
    both = words + longer
    assert sorted((both[i], both[j]) for i, j in zip(a, b)) == sorted(
        (v, w) for n, v in enumerate(words) for w in both[n + 1:] if one_edit(v, w))


@pytest.mark.parametrize("most", [50_000, 3])
def test_matches_comparing_all_pairs(spark, most):
    draw = random.Random(4)
    counts = {"".join(draw.choices("abcé", k=draw.randint(2, 7))): draw.choice([1, 2, 3, 8, 8, 40]) for _ in range(600)}
    counts |= {"x" * 3000: 5, "x" * 3001: 50, "x" * 1500 + "y" + "x" * 1499: 1}  # very long words
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), most)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect()) == by_hand(counts)


def test_counts_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 2)
    texts = ["Straße STRAßE straße", "naïve-naïve, naïve", None, "", "漢字 x2", "four four four", "ÀÉÎÕÜ ÀÉÎÕÜ àéîõü ÀÉÎÕÜ", "ab×÷cd " * 100_000]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, texts[0]]], "text string, word string")
    wanted = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for t in [*texts, texts[0]] for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in count_words(docs).collect()} == {w: n for w, n in wanted.items() if len(w) >= 5 and n >= 3}


def test_empty_tables(spark):
    none = count_words(spark.createDataFrame([], "text string"))
    assert none.isEmpty() and spelling_variants(none).isEmpty()
