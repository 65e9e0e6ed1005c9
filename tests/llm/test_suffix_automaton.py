"""Matching statistics against a search of all runs, over small made-up alphabets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from raritas.llm import repeated_spans
from raritas.llm.chunks import Chunk
from raritas.llm.suffix_automaton import SuffixAutomaton


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_long_matches_against_all_runs(letters):
    draw = random.Random(letters)
    for _ in range(60):
        reference = draw.choices(range(letters), k=draw.randrange(60))
        text = draw.choices(range(letters + 1), k=draw.randrange(60))
        least = draw.randrange(1, 8)
        held = {tuple(reference[p:p + least]) for p in range(len(reference) - least + 1)}
        expected = [p for p in range(least - 1, len(text)) if tuple(text[p - least + 1:p + 1]) in held]
        assert SuffixAutomaton(reference).long_matches(text, least) == expected


def test_matches_over_many_shards(monkeypatch):
    """Every word of a known passage goes, whichever shard holds it, and no match crosses texts or passages."""
    monkeypatch.setattr(repeated_spans, "SHARD_WORDS", 8)
    passages = [b"a b c d e", b"f g h i", b"c d x", b"j k l m n o"]
    texts = [b"q a b c d e f g r", b"j k l", b"m n o", b"", b"f g h i j k l m"]
    raw = b"\n".join(texts)
    chunk = Chunk(None, None, np.cumsum([len(t) + 1 for t in texts]) - 1, raw)
    first = np.cumsum([0] + [len(t.split()) for t in texts])
    gone = repeated_spans._repeated(chunk, first, passages, 4)
    assert [w for w, g in zip(raw.split(), gone) if not g] == b"q f g r j k l m n o".split()
