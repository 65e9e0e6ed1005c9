"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from raritas.llm import language_model, neighbours
from raritas.llm.containment import find_leaks
from raritas.llm.language_id import learn_languages, predict_language
from raritas.llm.language_model import WIDTH, Choice, Model, choose_words, score_texts
from raritas.llm.mixing import fit_budget, mix_sources
from raritas.llm.near_duplicates import COORDINATES, drop_near_duplicates, near_duplicates, signature
from raritas.llm.neighbours import nearest_neighbours
from raritas.llm.pieces import Encoder
from raritas.llm.queries import tokenizer_spec
from raritas.llm.repeated_spans import digest, remove_repeats
from raritas.llm.token_counts import count_tokens
from raritas.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from raritas.llm.toxicity import Lexicon, drop_toxic, fold, labelled_texts, learn_lexicon, score_toxicity

#: Extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, id string, score string, size string, n_words string, kept string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["The", "of", "über", "naïve", "x y", "<|endoftext|>"]
    base = [draw.choices(words, k=n) for n in (1, 4, 5, 34, 35, 36, 80, 200, 400, 900)]
    near = [[w if draw.random() > 0.01 else "changed" for w in base[8]] for _ in range(6)]
    shared = draw.choices(words, k=60)
    rows = [*base, *near, base[7], base[7], shared + base[6], base[5] + shared, ["a"] * 90]
    found = [" ".join(r) for r in rows] + [None, "", "  \n\t ", "one\r\ntwo   three \n  four ", "mixed CASE Text of five"]
    return [*enumerate(found), (3, found[3]), (None, found[7])]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i else None, "x", "x", "x", "x", "x") for i, t in texts], SCHEMA)


@pytest.fixture
def docs(spark, texts):
    return frame(spark, texts)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    spec = tokenizer_spec()
    for result in (remove_repeats(none), near_duplicates(none), drop_near_duplicates(none), count_tokens(none, spec), mix_sources(none),
                   read_token_files(write_token_files(none, spec, 2)), score_texts(none, F.lit(True)), predict_language(none, learn_languages(none.withColumn("lang", F.lit("en")))),
                   score_toxicity(none, learn_lexicon(none.withColumn("toxic", F.lit(1)))), find_leaks(none, docs.withColumnRenamed("doc_id", "item_id")),
                   nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0


def test_repeats_against_all_windows(docs, texts):
    words = [(t or "").encode().split() for _, t in texts]
    seen = Counter(tuple(w[p:p + 35]) for w in words for p in range(len(w) - 34))
    expected = []
    for (i, _), w in zip(texts, words):
        gone = {q for p in range(len(w) - 34) if seen[tuple(w[p:p + 35])] > 1 for q in range(p, p + 35)}
        kept = b" ".join(x for q, x in enumerate(w) if q not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    got = remove_repeats(docs).select("doc_id", "n_words", "n_removed", digest("kept"), F.expr("aggregate(spans, 0L, (a, s) -> a + s.words)")).collect()
    assert Counter(map(tuple, [r[:4] for r in got])) == Counter(expected)
    assert all(r[2] == r[4] for r in got)


def test_groups_against_all_pairs(docs, texts):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[p:p + 5]) for p in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(docs, percent=85).collect()
    assert len(rows) == len(texts)
    assert all((r.component_id, r.n_shingles, r.kept) == (group.get(r.doc_id), len(sets[r.doc_id]), r.doc_id is None or group[r.doc_id] == r.doc_id) for r in rows)
    left = drop_near_duplicates(docs, percent=85)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(group.values())) and ids.count(None) == 1


def test_unrelated_sets_share_no_signature_value():
    draw = np.random.default_rng(5)
    found = np.stack([signature(draw.integers(0, 2**63, 5000).astype(np.uint64)) for _ in range(1500)])
    assert all(len(np.unique(found[:, i])) == len(found) for i in range(COORDINATES))


def test_texts_that_share_an_id_link_both_groups(spark):
    line = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    rows = [(5, line(0, 60)), (5, line(100, 160)), (7, line(0, 59)), (2, line(100, 159)), (9, line(200, 260)), (8, line(200, 260)), (8, line(200, 260)), (1, "")]
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(5, 2, False), (7, 2, False), (2, 2, True), (9, 8, False), (8, 8, True), (1, 1, True)}


def test_counts_and_files_equal_the_tokenizer(docs, texts):
    tokenizer = Tokenizer.from_str(tokenizer_spec())
    ids = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    counted = Counter(map(tuple, count_tokens(docs, tokenizer_spec(), limit=50).collect()))
    assert counted == Counter((i, len((t or "").encode()), len(x), len(x) > 50) for (i, t), (_, x) in zip(texts, ids))
    ordered = sorted(((i, t or "", [*x, 2]) for (i, x), (_, t) in zip(ids, texts)), key=lambda r: (r[0] is not None, r[0], r[1]))
    start, expected = 0, []
    for i, _, x in ordered:
        expected.append((i, start, len(x), zlib.crc32(np.array(x, "<u4").tobytes())))
        start += len(x)
    files = write_token_files(docs, tokenizer_spec(), 2, bytes_per_shard=2000)
    assert files.select("shard").distinct().count() > 1
    assert sorted(map(tuple, read_token_files(files).collect()), key=lambda r: r[1]) == expected


def test_long_blanks_and_added_strings_are_encoded_alike():
    encoder = Encoder(tokenizer_spec())
    for text in ("\t" * 2_000_000 + "a", " " * 2_000_000, "one <|endoftext|> two", "tab\x85\xa0 \x1cnaïve Ж 中文 \u3000 end"):
        assert encoder.ids(text) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 65535, 65536, 140000])
def test_packed_ids_come_back(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert (unpack_ids(n, *pack_ids(ids)) == ids).all()


def test_budgets_are_met_exactly_where_lengths_allow():
    draw = np.random.default_rng(1)
    sizes, counts = np.arange(1, 900), draw.integers(1, 30, 899)
    for budget in (0, 1, 777, 123_456, 5_000_000):
        taken = fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (taken * sizes).sum() == budget


def test_mix_follows_weights_and_limits(spark):
    # Three sources; the first asks for more than three times its size.
    rows = [(i, "w " * (1 + i % 17), s) for s, n in (("a", 100), ("b", 900), (None, 2000)) for i in range(n)]
    table = spark.createDataFrame([(k, t, s) for k, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string")
    got = mix_sources(table).toPandas()
    total = got["size"].sum()
    by = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum")).sort_index()
    first, second, third = by.index
    assert by["target"].tolist() == pytest.approx([3 * first, (total - 3 * first) * 2 / 3, (total - 3 * first) / 3])
    assert (abs(by["taken"] - by["target"]) <= 1).all() and (got["taken"] <= 3 * got["size"]).all()
    again = mix_sources(table.repartition(5)).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()


def test_leaks_against_all_pairs(spark, docs, texts):
    items = {1: texts[8][1].split()[100:140], 2: texts[9][1].split()[5:30] + ["new"] * 3, 3: ["nowhere"] * 9, 4: texts[1][1].split()[:3]}
    table = spark.createDataFrame([*[(i, " ".join(w)) for i, w in items.items()], (5, None), (None, "w1")], "item_id long, text string")
    def runs(text, n):
        w = [x for x in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()]
        return {tuple(w[p:p + n]) for p in range(len(w) - n + 1)}
    expected = set()
    for item, w in items.items():
        n = min(5, len(w))
        own = runs(" ".join(w), n)
        expected |= {(i, item) for i, t in texts if i is not None and len(own & runs(t, n)) >= 0.8 * len(own)}
    found = find_leaks(docs, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and expected
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()


def test_short_benchmark_items_reject_only_their_own_text(spark, tmp_path):
    passage = "one long passage of a benchmark that nobody else wrote"
    spark.createDataFrame([(1, "yes"), (2, passage), (3, None), (4, "to be or not")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "She said yes to all of it."), (2, "Yes!"), (3, f"before {passage} after"), (4, "to be or not to be"), (5, "To be, or not"), (6, None), (7, "no")]
    left = corpus_pipeline.reject_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert left.columns == ["doc_id", "text"] and sorted(r.doc_id for r in left.collect()) == [1, 4, 6, 7]


def test_crowded_leaves_are_compared_in_blocks_of_both_sides(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    index = spark.range(1000).selectExpr("id", "array(1D) AS vector", "int(id % 10 = 0) AS leaf")
    asked = spark.range(600).selectExpr("id", "array(1D) AS vector", "0 AS leaf")
    queries, rows = neighbours.in_blocks(asked, index)
    group = ["leaf", "query_block", "row_block"]
    assert queries.groupBy(*group).count().agg(F.max("count")).first()[0] < 100
    assert rows.groupBy(*group).count().agg(F.max("count")).first()[0] < 200
    met = queries.select(*group, F.col("id").alias("query")).join(rows, group)
    assert met.count() == met.select("query", "id").distinct().count() == 600 * 900


def test_neighbours_reach_the_recall_and_skip_odd_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 12))
    own = centres[draw.integers(0, 30, 4000)] + draw.normal(size=(4000, 12)) / 3
    own[100:700] = own[100]  # one crowded place
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] * 12), (9004, [None] * 12), (9005, [1.0, 2.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(own)] + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        near = own @ own[query]
        near[query] = -np.inf
        true = np.lexsort((np.arange(4000), -near))[:20]
        found = found.sort_values("rank")
        assert len(found) == 20 and np.allclose(found["score"], near[found["vec_id"]])
        hits += len(set(true) & set(found["vec_id"]))
    assert got["query_id"].nunique() == 200 and hits >= 0.9 * 200 * 20


def test_base_scores_by_hand_and_model_beats_them(spark, docs, texts):
    training = F.col("doc_id").isNotNull() & (F.col("doc_id") % 4 != 0)
    tokens = [[*(t or "").encode().lower().split(), None] for _, t in texts]
    counts = Counter(w for (i, _), own in zip(texts, tokens) if i is not None and i % 4 for w in own)
    n = sum(counts.values())
    expected = Counter((i, len(own), sum(counts[w] > 0 for w in own), n,
                        round(sum(np.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own), 6)) for (i, _), own in zip(texts, tokens))
    rows = score_texts(docs, training).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    # Words that follow each other in pairs are easier to predict than by counts.
    pairs = random.Random(1)
    line = lambda: " ".join(f"{c} {c}{c}" for c in pairs.choices("abcdefgh", k=150))
    scored = score_texts(spark.createDataFrame([(i, line()) for i in range(400)], "doc_id long, text string"), F.col("doc_id") % 5 != 0)
    held = scored.where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.9 * held[1]


def test_probabilities_add_up_to_one():
    draw = np.random.default_rng(3)
    model = Model(*(draw.normal(size=size).astype(np.float32) for size in ((2, 50, WIDTH), (50, WIDTH), 50, (1, WIDTH))))
    before = np.repeat(draw.integers(0, 50, (6, 2)), 50, axis=0)
    items = np.tile(np.arange(50), 6)
    assert np.exp(model.log_shares(before, items)).reshape(6, 50).sum(axis=1) == pytest.approx(np.ones(6), rel=1e-5)
    choice = Choice.start(draw.integers(1, 9, 50))
    for _ in range(20):
        choice.learn(model.hidden(before), items)
    assert np.exp(choice.log_shares(model.hidden(before), items)).reshape(6, 50).sum(axis=1) == pytest.approx(np.ones(6), rel=1e-5)
    # A class keeps room for one unseen word beside those it has.
    words = np.array([1, 1, 1, 2, 2, 2, 2, 3], np.uint64)
    logs = choose_words(model, words, before[:8], np.ones(8, bool), 0)
    assert 0.5 < np.exp(logs[[0, 3, 7]]).sum() < 1


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BYTES", 20_000)
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choices([f"{a}{b}" for a in "abcdefgh" for b in "klmnop"], k=60))) for i in range(500)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_texts(table.repartition(n), F.col("doc_id") % 7 != 2).collect()} for n in (1, 12))
    assert one == pytest.approx(many, rel=1e-5)


def test_rare_words_follow_their_contexts():
    # Each of 400 words of a class comes after only one of eight items.
    draw = np.random.default_rng(1)
    model = Model(*(draw.normal(size=size).astype(np.float32) for size in ((2, 8, WIDTH), (8, WIDTH), 8, (1, WIDTH))))
    before = np.stack((draw.integers(0, 8, 40_000), np.zeros(40_000, int)), axis=1)
    words = (before[:, 0] * 50 + draw.integers(0, 50, 40_000)).astype(np.uint64)
    logs = choose_words(model, words, before, np.arange(40_000) % 5 > 0, 0)
    assert logs[::5].mean() > np.log(1 / 400) + 1


def test_languages_on_held_out_texts(spark):
    draw = random.Random(4)
    words = {"en": "the house was near river with green trees and they walked home".split(), "de": "das haus stand nahe am fluss mit grünen bäumen und sie gingen heim".split(),
             "fr": "la maison était près de la rivière avec des arbres verts et ils rentraient".split()}
    rows = [(i, lang, " ".join(draw.choices(words[lang], k=12))) for i, lang in enumerate(draw.choices(list(words), k=300))]
    table = spark.createDataFrame([*rows, (900, "en", None), (901, None, "12 34 !"), (902, "en", "river " * 500_000)], "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in predict_language(table, learn_languages(table.where("doc_id % 3 != 1"))).collect()}
    assert sum(got[i].lang_pred == lang for i, lang, _ in rows if i % 3 == 1) >= 98
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_code_lengths_by_hand(spark):
    """Shares of a frozen context tree, worked out byte by byte."""
    texts = {"aa": ["abab cab", "abba"], "bb": ["xyz xyz yx"]}
    table = spark.createDataFrame([(lang, t) for lang, own in texts.items() for t in own * 3], "lang string, text string")
    trees = learn_languages(table)

    def bits(lang, text):
        seen = Counter()
        for own in texts[lang] * 3:
            raw = b"\n\n\n" + own.encode()
            seen.update((raw[i - n:i], raw[i]) for i in range(3, len(raw)) for n in range(4))
        raw, total = b"\n\n\n" + text.encode(), 0.0
        for i in range(3, len(raw)):
            for n in (3, 2, 1, 0):
                follow = {b: c for (context, b), c in seen.items() if context == raw[i - n:i]}
                if raw[i] in follow:
                    total -= np.log2(follow[raw[i]] / (sum(follow.values()) + len(follow)))
                    break
                if follow:
                    total -= np.log2(len(follow) / (sum(follow.values()) + len(follow)))
            else:
                total += 8
        return total

    tried = ["abab", "xyzab", "q", "cabba xyx", "bab" * 1_000_000]
    rows = spark.createDataFrame(list(enumerate(tried)), "doc_id long, text string").coalesce(1)
    for row in predict_language(rows, trees).where("doc_id < 4").collect():
        text = tried[row.doc_id]
        a, b = bits("aa", text), bits("bb", text)
        assert row.lang_pred == ("aa" if a <= b else "bb")
        assert row.score == pytest.approx(1 / (1 + 2 ** (-abs(a - b) * 20 / len(text))), rel=1e-4)


def test_signs_that_are_no_letters_have_no_language(spark):
    trees = learn_languages(spark.createDataFrame([("en", "one half of it")] * 3, "lang string, text string"))
    rows = [(1, "½ 12²"), (2, "①"), (3, "² a"), (4, "\u0301 _ 7")]
    found = predict_language(spark.createDataFrame(rows, "doc_id long, text string"), trees).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "en", 4: "und"}


def test_toxicity_on_held_out_texts_and_disguises(spark):
    draw = random.Random(6)
    plain = [f"word{c}{d}".replace("word", draw.choice(["lum", "ner", "tas"])) for c in "abcdefgh" for d in "klmnop"]
    def text(bad):
        own = draw.choices(plain, k=60)
        for _ in range(3 * bad):
            own[draw.randrange(60)] = draw.choice(["blarg", "blargish", "snurk"])
        return " ".join(own)
    rows = [(i, int(i % 8 == 0), text(i % 8 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    lexicon = learn_lexicon(table.where("doc_id % 5 != 0"))
    got = {r.doc_id: r.score for r in score_toxicity(table, lexicon).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, toxic, _ in rows if i % 5 == 0)
    assert lexicon.density("you SNURK") == lexicon.density("you 5nuгk".replace("г", "r")) > 0
    assert lexicon.density(None) == lexicon.density("") == 0 and fold("Іdі0t") == "idiot"
    harmless = Lexicon({"snurk": 5.0}, frozenset({"little snurk"}))
    assert harmless.density("a little snurk") == 0 < harmless.density("a big snurk")
    assert harmless.density("a little" + " -" * 50 + " snurk") == 0
    long = " ".join(["some"] * 999 + ["snurk"])
    assert harmless.density(long) == harmless.density(long.replace(" ", "\n")) == harmless.density(long.replace(" ", "  ")) == 5 / 1000
    assert Lexicon({"坏蛋": 5.0}).density("天" * 1998 + "坏蛋") < 0.01
    kept = drop_toxic(table.withColumn("score", F.lit("x")), lexicon)
    assert kept.columns == ["doc_id", "toxic", "text", "score"] and kept.where("toxic = 1").count() == 0 and kept.count() == 1050


def test_short_unspaced_and_rare_toxic_words_are_learned(spark):
    draw = random.Random(8)
    plain = [a + b for a in ("lumo", "nera", "tasi", "of", "in") for b in ("k", "l", "m", "n", "p", "r", "s")]
    def text(i):
        own = draw.choices(plain, k=12)
        signs = draw.choices("天地人山水火木金土日月", k=8)
        if i < 3000:  # eleven texts hold the rare word
            own[6] = "snurk" if i % 280 == 2 else "zug" if i % 2 else own[6]
            signs[4] = signs[4] if i % 2 or i % 280 == 2 else "坏蛋"
        return " ".join(own) + " " + "".join(signs)
    table = spark.createDataFrame([(int(i < 3000), text(i)) for i in range(15_000)], "toxic int, text string")
    lexicon = learn_lexicon(table)
    assert all(lexicon.density(t) > 0 for t in ("a zug here", "天地坏蛋山水", "some snurk"))
    assert lexicon.density("a zugo here") == lexicon.density("天地山水") == 0


def test_labels_meet_their_texts_and_stay_bounded(spark):
    table = spark.createDataFrame([*((i, f"text {i}", "x") for i in range(4000)), (7, "text 7b", "x"), (None, "none", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(1, 3000)), (7, 1), (None, 1), (3500, None), (9999, 1)], "doc_id long, toxic int")
    found = Counter(map(tuple, labelled_texts(table, labels).collect()))
    assert found == Counter([*((i % 2, f"text {i}") for i in range(1, 3000)), (1, "text 7b")])
    assert 350 < labelled_texts(table, labels, most=500).count() < 650
    assert labelled_texts(table.where("false"), labels).count() == labelled_texts(table, labels.where("false")).count() == 0
