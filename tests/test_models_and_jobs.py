"""Jobs without reference SQL: models, tagging, splits and exports."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from raritas.operators.features import TokenVocabulary, encode, prepare_rows
from raritas.operators.taxonomy import TermSets, build_taxonomy
from raritas.operators.versions import latest_printings
from raritas.plans import metadata, printings, sheets
from raritas.sources.tables import read_table

WS = r"[\t\n\x0b\x0c\r \x85\xa0  -     　]"


def brute_tag(line, terms):
    """Plain-Python tagging of one type line, for comparison."""
    if line is None:
        return [], [], []
    text = re.sub(f"^{WS}+|{WS}+$", "", line)
    text = re.sub(f"{WS}*[-–—]{WS}*", " — ", text)
    out = {"sup": [], "typ": [], "sub": []}
    seen = {"sup": set(), "typ": set(), "sub": set()}
    for face in re.split(f"{WS}*//{WS}*", text):
        head, _, tail = face.partition("—")
        got = {"sup": [], "typ": [], "sub": []}
        for w in [w for w in re.split(f"{WS}+", head) if w]:
            if w in terms.supertypes:
                got["sup"].append(w)
            elif w in terms.types:
                got["typ"].append(w)
        words = [w for w in re.split(f"{WS}+", tail) if w]
        i = 0
        while i < len(words):
            pair = " ".join(words[i:i + 2]) if i + 1 < len(words) else None
            if pair in terms.subtypes:
                got["sub"].append(pair)
                i += 2
                continue
            if words[i] in terms.subtypes:
                got["sub"].append(words[i])
            i += 1
        for k in got:
            out[k] += [t for t in got[k] if t not in seen[k]]
            seen[k] |= set(got[k])
    return out["sup"], out["typ"], out["sub"]


def test_tagging_matches_brute_force(spark, sf001):
    terms = TermSets.from_taxonomy(build_taxonomy(read_table(spark, sf001, "type_catalogs")))
    lines = {r["print_id"]: r["type_line"] for r in
             latest_printings(read_table(spark, sf001, "card_printings")).collect()}
    tagged = printings.tag_type_lines(spark, sf001).collect()
    assert len(tagged) == len(lines)
    for r in tagged:
        assert (r["supertypes"], r["types"], r["subtypes"]) == brute_tag(lines[r["print_id"]], terms)


def test_split_and_publish_is_exact(spark, sf001):
    split = sheets.split_and_publish_printings(spark, sf001)
    n = read_table(spark, sf001, "card_printings").count()
    assert split.count() == n
    assert split.where("split = 'test'").count() == math.ceil(0.3 * n)
    again = sheets.split_and_publish_printings(spark, sf001)
    assert sorted(split.collect()) == sorted(again.collect())


def test_process_card_data_quotas(spark, sf001):
    out = metadata.process_card_data(spark, sf001)
    split = metadata.stratified_holdout_split(spark, sf001)
    assert out.where(F.col("split").isNotNull()).count() == split.count()
    assert out.where(F.col("split").isNull() & F.col("rarity_numeric").isNotNull()).count() == 0


def test_vocabulary_round_trip(spark, sf001, scratch):
    rows = prepare_rows(read_table(spark, sf001, "card_metadata"))
    vocab = TokenVocabulary.fit(rows)
    vocab.save(f"{scratch}/vocab", spark)
    again = TokenVocabulary.load(spark, f"{scratch}/vocab")
    assert again.entries == vocab.entries
    assert encode(rows, again).columns == encode(rows, vocab).columns


def brute_unknown(line, terms):
    """Plain-Python unknown head and tail words of one type line."""
    text = re.sub(f"^{WS}+|{WS}+$", "", line)
    text = re.sub(f"{WS}*[-–—]{WS}*", " — ", text)
    heads, tails = set(), set()
    for face in re.split(f"{WS}*//{WS}*", text):
        head, _, tail = face.partition("—")
        heads |= {w for w in re.split(f"{WS}+", head) if w
                  and w not in terms.supertypes and w not in terms.types}
        words = [w for w in re.split(f"{WS}+", tail) if w]
        i = 0
        while i < len(words):
            if i + 1 < len(words) and " ".join(words[i:i + 2]) in terms.subtypes:
                i += 2
                continue
            if words[i] not in terms.subtypes:
                tails.add(words[i])
            i += 1
    return heads, tails


def test_unknown_terms_match_brute_force(spark, sf001):
    terms = TermSets.from_taxonomy(build_taxonomy(read_table(spark, sf001, "type_catalogs")))
    expected = {}
    for r in latest_printings(read_table(spark, sf001, "card_printings")).collect():
        if r["type_line"] is None:
            continue
        heads, tails = brute_unknown(r["type_line"], terms)
        for part, words in (("head", heads), ("tail", tails)):
            for w in words:
                expected[(part, w)] = expected.get((part, w), 0) + 1
    got = {(r["part"], r["word"]): r["printings"]
           for r in printings.unknown_type_terms(spark, sf001).collect()}
    assert got == expected


def test_stream_card_metadata_matches_batch(spark, sf001):
    from raritas.plans.assets import build_card_metadata
    from raritas.streaming.jobs import stream_card_metadata
    batch = build_card_metadata(spark, sf001).collect()
    streamed = stream_card_metadata(spark, sf001).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch))
