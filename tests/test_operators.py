"""Operators on small hand-built frames with hand-derived expected values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raritas.functions.columns import (head_token_count, ordinal, release_year, safe_name,
                                       split_list, url_extension, word_count)
from raritas.operators import metrics, profile
from raritas.operators.assets import asset_manifest
from raritas.operators.cleaning import duplicate_groups, numeric_profile, sample_rows
from raritas.operators.features import TOKEN_FAMILIES, TokenVocabulary, encode, prepare_rows
from raritas.operators.scale import min_max, standardize
from raritas.operators.split import class_quotas, stratified_folds, stratified_split
from raritas.operators.taxonomy import TermSets, tag_type_line, unknown_words
from raritas.operators.versions import latest_by
from raritas.sources.csv_io import read_csv, sheet_table, write_csv
from raritas.sources.tables import METADATA_SCHEMA, PRINTING_SCHEMA

TERMS = TermSets(supertypes=("Basic", "Legendary"),
                 types=("Artifact", "Creature", "Instant", "Land", "Sorcery"),
                 subtypes=("Adventure", "Assembly-Worker", "Druid", "Elf", "Forest", "Lord",
                           "Time Lord"))

TAGGING_CASES = [
    ("Legendary Creature — Elf Druid", ["Legendary"], ["Creature"], ["Elf", "Druid"], 2),
    ("Creature — Time Lord Elf", [], ["Creature"], ["Time Lord", "Elf"], 1),
    ("Basic Land - Forest", ["Basic"], ["Land"], ["Forest"], 4),
    ("Artifact Creature — Assembly-Worker", [], ["Artifact", "Creature"], [], 2),
    ("Instant // Sorcery", [], ["Instant", "Sorcery"], [], 3),
    ("Creature — Elf // Creature — Elf Druid", [], ["Creature"], ["Elf", "Druid"], 1),
    ("Creature — Elf Elf", [], ["Creature"], ["Elf", "Elf"], 1),
    ("Land — Elf", [], ["Land"], ["Elf"], 1),
    ("creature — Gnome", [], [], [], 1),
    ("", [], [], [], 1),
]


def test_tagging_cases(spark):
    rows = [(i, line) for i, (line, *_rest) in enumerate(TAGGING_CASES)] + [(99, None)]
    df = spark.createDataFrame(rows, "id int, type_line string")
    tagged = tag_type_line(df, "type_line", TERMS).withColumn(
        "heads", head_token_count("type_line"))
    got = {r["id"]: r for r in tagged.collect()}
    for i, (_line, sup, typ, sub, heads) in enumerate(TAGGING_CASES):
        assert got[i]["supertypes"] == sup
        assert got[i]["types"] == typ
        assert got[i]["subtypes"] == sub
        assert got[i]["heads"] == heads
    assert got[99]["supertypes"] == [] and got[99]["subtypes"] == []


def test_unknown_words_counts_printings(spark):
    df = spark.createDataFrame([(1, "creature — Gnome Gnome"), (2, "Creature — Gnome"),
                                (3, None)], "id int, type_line string")
    got = {(r["part"], r["word"]): r["printings"]
           for r in unknown_words(df, "type_line", TERMS, "id").collect()}
    assert got == {("head", "creature"): 1, ("tail", "Gnome"): 2}


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("Oak, Elder★", "https://x/a/b.jpg?1712", "2019-05-01", "a  b c\td", "B,U")],
        "name string, url string, released string, text string, colors string")
    r = df.select(safe_name("name").alias("n"), url_extension("url").alias("e"),
                  release_year("released").alias("y"), word_count("text").alias("w"),
                  split_list("colors").alias("c")).first()
    assert (r.n, r.e, r.y, r.w, r.c) == ("Oak Elder★", ".jpg", 2019, 4, ["B", "U"])
    cases = spark.createDataFrame(
        [("https://x/a/b?v=1.2",), ("https://x/a/noext?1",), ("https://x/a.b/c",)], "u string")
    assert [r[0] for r in cases.select(url_extension("u")).collect()] == [".2", "", ""]
    years = spark.createDataFrame([("soon",), (None,), ("1999",), ("",)], "d string")
    assert [r[0] for r in years.select(release_year("d")).collect()] == [None, 2000, 1999, None]


def test_split_list_blank_and_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("B",), ("B,U",)], "c string")
    assert [r[0] for r in df.select(split_list("c")).collect()] == [[], [], ["B"], ["B", "U"]]


def test_ordinal_is_exact(spark):
    df = spark.createDataFrame([("common",), ("Rare",), (" rare",), ("bonus",), (None,)], "r string")
    assert [r[0] for r in df.select(ordinal("r")).collect()] == [0, None, None, 5, None]


def test_class_quotas_largest_remainder():
    assert class_quotas({0: 6, 1: 3, 2: 2}, 0.3) == {0: 4, 1: 2, 2: 1}


def test_stratified_split_sizes_and_stability(spark):
    rows = [(i, 0) for i in range(6)] + [(10 + i, 1) for i in range(3)] + [(20 + i, 2) for i in range(2)]
    df = spark.createDataFrame(rows, "k long, label int")
    split = stratified_split(df, "label", "k", 0.3, 42)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts == {(0, "train"): 4, (0, "test"): 2, (1, "train"): 2, (1, "test"): 1,
                      (2, "train"): 1, (2, "test"): 1}
    again = stratified_split(df.repartition(5), "label", "k", 0.3, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_stratified_split_large_is_exact(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("k"), (F.col("id") % 7 % 3).cast("int").alias("label"))
    split = stratified_split(df, "label", "k", 0.3, 42)
    n_test = split.where("split = 'test'").count()
    assert n_test == math.ceil(0.3 * 20000)
    assert split.select("k").distinct().count() == 20000


def test_single_row_class_fails(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "k long, label int")
    with pytest.raises(ValueError):
        stratified_split(df, "label", "k")


def test_folds_balanced(spark):
    df = spark.range(0, 103).select(F.col("id").alias("k"), (F.col("id") % 2).cast("int").alias("label"))
    folds = stratified_folds(df, "label", "k", 5, 42)
    sizes = {}
    for r in folds.groupBy("label", "fold").count().collect():
        sizes.setdefault(r["label"], []).append(r["count"])
    for per_class in sizes.values():
        assert max(per_class) - min(per_class) <= 1
    assert folds.count() == 103


def test_describe_and_box_stats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    d = profile.describe(df, ["x"]).first()
    assert d["mean"] == 4 and abs(d["std"] - 4.082483) < 1e-6
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 4.75)
    b = profile.box_stats(df, ["x"]).first()
    assert (b["lo_fence"], b["hi_fence"]) == (-2.75, 9.25)
    assert (b["whisker_lo"], b["whisker_hi"], b["outliers"]) == (1.0, 4.75, 1)


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (3.0,)], "x double")
    got = [(r["bin"], r["bin_start"], r["rows"]) for r in profile.histogram(df, "x").orderBy("bin").collect()]
    assert got == [(0, 0.0, 2), (1, 1.0, 0), (2, 2.0, 0), (3, 3.0, 1)]
    empty = spark.createDataFrame([], "x double")
    assert profile.histogram(empty, "x").count() == 0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.5)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation(df, ["a", "b"]).collect()}
    xs, ys = [1.0, 2.0, 4.0], [2.0, 4.0, 8.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    expected = sxy / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert abs(got[("a", "b")] - expected) < 1e-12 and got[("a", "b")] == got[("b", "a")]


def test_scaling(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "k int, x double, c double")
    z = {r["k"]: r for r in standardize(df, ["x", "c"]).collect()}
    assert abs(z[1]["x"] + 1.224745) < 1e-6 and z[2]["x"] == 0 and z[1]["c"] == 0
    m = {r["k"]: r for r in min_max(df, ["x", "c"]).collect()}
    assert (m[1]["x"], m[2]["x"], m[3]["x"], m[2]["c"]) == (0.0, 0.5, 1.0, 0.0)


FIVE_PAIRS = [(0, 0), (1, 1), (1, 0), (1, 1), (0, 0)]


def test_metrics_on_five_pairs(spark):
    df = spark.createDataFrame(FIVE_PAIRS, "y int, p int")
    assert abs(metrics.accuracy(df, "y", "p").first()["accuracy"] - 0.8) < 1e-9
    assert abs(metrics.mean_absolute_error(df, "y", "p").first()["mae"] - 0.2) < 1e-9
    rep = {r["label"]: r for r in metrics.classification_report(df, "y", "p").collect()}
    assert abs(rep["0"]["precision"] - 2 / 3) < 1e-9 and rep["0"]["recall"] == 1.0
    assert abs(rep["0"]["f1"] - 0.8) < 1e-9 and rep["0"]["support"] == 2
    assert rep["1"]["precision"] == 1.0 and abs(rep["1"]["recall"] - 2 / 3) < 1e-9
    assert rep["1"]["support"] == 3 and abs(rep["accuracy"]["f1"] - 0.8) < 1e-9
    assert abs(rep["weighted avg"]["recall"] - 0.8) < 1e-9


def test_validation_errors(spark):
    with pytest.raises(ValueError, match="empty"):
        metrics.validate_dataset(spark.createDataFrame([], "rarity_numeric int"), "rarity_numeric")
    with pytest.raises(ValueError, match="rarity_numeric"):
        metrics.validate_dataset(
            spark.createDataFrame([(2.0, "453")], "cmc double, collector_number string"),
            "rarity_numeric")


def test_quality_gate_examples(spark):
    runs = spark.createDataFrame(
        [(1, 0.65, "PASSED"), (2, 0.6499, "PASSED"), (3, 0.9, "FAILED"), (4, None, "PASSED"),
         (5, 0.9, None), (6, float("nan"), " passed "), (7, 0.1, "")],
        "run_id long, accuracy double, test_status string")
    got = {r["run_id"]: (r["alert"], r["reason"]) for r in metrics.quality_gate(runs).collect()}
    assert got == {1: (False, None), 2: (True, "low_accuracy"), 3: (True, "tests_failed"),
                   4: (True, "low_accuracy"), 5: (True, "tests_failed"),
                   6: (True, "low_accuracy"), 7: (True, "both")}


def _meta_row(meta_id, cmc, image_paths="cards/a.jpg", year=2000, rarity="common",
              colors=None, types=None, supertypes=None):
    return (meta_id, image_paths, cmc, str(meta_id), 0, colors, year, 1, 3, colors, rarity,
            supertypes, types, None)


def test_prepare_rows_filters(spark):
    rows = [_meta_row(1, 0.5), _meta_row(2, 20.0), _meta_row(3, 20.5), _meta_row(4, 1e6),
            _meta_row(5, None), _meta_row(6, float("nan")), _meta_row(7, 1.0, image_paths=None),
            _meta_row(8, 1.0, image_paths=";x.jpg"), _meta_row(9, 1.0, year=None),
            _meta_row(10, 1.0, rarity=None), _meta_row(11, 1.0, rarity="promo")]
    kept = prepare_rows(spark.createDataFrame(rows, METADATA_SCHEMA))
    got = {r["meta_id"]: r["rarity_numeric"] for r in kept.collect()}
    assert got == {1: 0, 2: 0, 11: None}


def test_vocabulary_merges_case_and_rejects_collisions(spark):
    rows = [_meta_row(1, 1.0, types="Beast,beast", colors="B"), _meta_row(2, 1.0, types="beast")]
    kept = prepare_rows(spark.createDataFrame(rows, METADATA_SCHEMA))
    vocab = TokenVocabulary.fit(kept)
    assert ("type", "Beast") in vocab.entries and ("type", "beast") not in vocab.entries
    enc = {r["meta_id"]: r for r in encode(kept, vocab).collect()}
    assert enc[2]["type_Beast"] == 1 and enc[1]["color_B"] == 1 and enc[2]["color_B"] == 0
    with pytest.raises(ValueError):
        TokenVocabulary([("color", "identity_B"), ("color_identity", "B")]).check_names()


def test_duplicate_groups_and_sample(spark):
    rows = [_meta_row(3, float("nan")), _meta_row(1, float("nan")), _meta_row(2, 1.0)]
    df = spark.createDataFrame([(r[0],) + r[1:] for r in rows], METADATA_SCHEMA)
    df = df.withColumn("collector_number", F.lit("x"))
    got = sorted((r["meta_id"], r["copies"]) for r in duplicate_groups(df, "meta_id").collect())
    assert got == [(1, 2), (2, 1)]
    big = spark.range(0, 500).withColumnRenamed("id", "k")
    a = sorted(r.k for r in sample_rows(big, 10, "k", 42).collect())
    b = sorted(r.k for r in sample_rows(big.repartition(7), 10, "k", 42).collect())
    assert a == b and len(set(a)) == 10


def test_latest_by_ignores_order_and_repeats(spark):
    rows = [("p", 1, 1, "old"), ("p", 2, 1, "new"), ("p", 2, 5, "newer-landing"),
            ("p", 1, 9, "late-old"), ("q", 1, 1, "only"), ("q", 1, 1, "only")]
    df = spark.createDataFrame(rows, "k string, u int, l int, v string")
    a = sorted(latest_by(df, ["k"], ["u", "l"]).collect())
    b = sorted(latest_by(df.union(df).repartition(3), ["k"], ["u", "l"]).collect())
    assert a == b == [Row(k="p", u=2, l=5, v="newer-landing"), Row(k="q", u=1, l=1, v="only")]


def _printing(pid, name, number, image_uris=None, faces=None, lang="en", layout="normal",
              released="2001-01-01"):
    return (pid, None, None, name, lang, layout, "s", number, None, None, None, released,
            None, None, None, image_uris, faces)


URIS = ("https://x/s/a.jpg?1", "https://x/n/a.jpg?2", None, None, None, None)


def test_manifest_cases(spark):
    face = lambda name, uris: (name, None, None, None, uris)
    rows = [_printing("a", "Oak, Elder", "1", URIS),
            _printing("b", "Sun // Moon", "2", None, [face("Sun", URIS), face("Moon", URIS)]),
            _printing("c", "Ash", "3", None, [face(None, URIS)]),
            _printing("d", "Bare", "4"),
            _printing("e", "Half", "5", None, [face("Left", None)]),
            _printing("f", "Big", "6", (None, None, "https://x/l/a.png", None, None, None))]
    df = spark.createDataFrame(rows, PRINTING_SCHEMA)
    got = {(r["print_id"], r["face_index"]): r for r in asset_manifest(df).collect()}
    assert got[("a", 0)]["path"] == "Oak Elder/s_1.jpg" and got[("a", 0)]["image_size"] == "small"
    assert got[("b", 2)]["path"] == "Sun  Moon/s_2_Moon.jpg"
    assert got[("c", 1)]["path"] == "Ash/s_3_face1.jpg"
    assert got[("d", 0)]["failure"] == "no_source" and got[("d", 0)]["path"] is None
    assert got[("e", 1)]["failure"] == "no_face_uris" and got[("e", 1)]["path"] is None
    assert got[("f", 0)]["image_size"] == "large" and got[("f", 0)]["path"] == "Big/s_6.jpg"


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows for the test: quotes, separators, line breaks, blanks.
    odd = ['a,"b"', "line\nbreak", "back\\slash", "  padded  ", "Éłånd ★", "", None]
    rows = [(i, t, float("nan") if i == 0 else 1e6, t) for i, t in enumerate(odd)]
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("x", T.DoubleType()), T.StructField("t", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    assert write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", schema)
    norm = lambda r: (r.k, r.s, "nan" if r.x != r.x else r.x, r.t)
    assert sorted(map(norm, back.collect())) == sorted(map(norm, df.collect()))
    assert not write_csv(df.limit(0), f"{scratch}/out")
    assert read_csv(spark, f"{scratch}/out", schema).count() == len(odd)


def test_sheet_table(spark):
    grid = spark.createDataFrame(
        [("train", 1, ["a", "b", "c"]), ("train", 2, ["1", ""]), ("train", 5, ["x", "y", "z", "extra"]),
         ("test", 3, ["a", "b", "c"])], "sheet string, row_num long, cells array<string>")
    got = {r["row_num"]: r for r in sheet_table(grid, columns=["a", "b", "c"]).collect()}
    assert set(got) == {2, 5}
    assert (got[2]["a"], got[2]["b"], got[2]["c"]) == ("1", None, None)
    assert (got[5]["a"], got[5]["c"]) == ("x", "z")
    with pytest.raises(ValueError):
        sheet_table(grid, sheet="nope", columns=["a"])


def test_numeric_profile(spark):
    df = spark.createDataFrame([("3", "1.5", "x", None), ("-2e3", "inf", "1", None)],
                               "a string, b string, c string, d string")
    got = {r["column_name"]: (r["non_null"], r["numeric"], r["integral"])
           for r in numeric_profile(df, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": (2, True, True), "b": (2, False, False), "c": (2, False, False),
                   "d": (0, False, False)}


def test_list_assets_reads_no_content(spark, scratch):
    import os
    from raritas.sources.store import list_assets
    for rel, size in [("Oak Elder/s_1.jpg", 5), ("Sun  Moon/s_2_Moon.jpg", 0), ("x/y/z.png", 3)]:
        os.makedirs(os.path.dirname(f"{scratch}/{rel}"), exist_ok=True)
        with open(f"{scratch}/{rel}", "wb") as fh:
            fh.write(b"a" * size)
    listed = list_assets(spark, scratch)
    got = {r["path"]: r["length"] for r in listed.collect()}
    assert got.get("Oak Elder/s_1.jpg") == 5 and got.get("x/y/z.png") == 3
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_taxonomy_documents_round_trip(spark, sf001, scratch):
    from raritas.operators.taxonomy import build_taxonomy, taxonomy_documents
    from raritas.sources.store import read_taxonomy_documents
    from raritas.sources.tables import read_table
    tax = build_taxonomy(read_table(spark, sf001, "type_catalogs"))
    taxonomy_documents(tax).write.mode("overwrite").json(f"{scratch}/docs")
    back = read_taxonomy_documents(spark, f"{scratch}/docs")
    assert sorted(back.collect()) == sorted(tax.select("kind", "category", "term").collect())


def test_vocabulary_reads_only_the_lists(spark):
    """Case variants in different rows still merge under the smallest."""
    rows = spark.createDataFrame([(["B"], ["b", "U"], [], ["x"]), (["b"], ["B"], ["Beast"], [])] * 3,
                                 ", ".join(f"_list_{fam} array<string>" for fam, _ in TOKEN_FAMILIES))
    assert TokenVocabulary.fit(rows).column_names == ["color_B", "color_identity_B", "color_identity_U", "type_Beast", "supertype_x"]
