"""Tags after a catalog update, outdated images, cleaned publications and the analysis of stored cards."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from raritas.operators import taxonomy
from raritas.operators.assets import outdated_files
from raritas.operators.features import prepare_rows
from raritas.plans import end_to_end, printings, sheets
from raritas.sources.tables import read_table


def test_a_new_term_changes_how_its_neighbours_are_read(spark):
    """Made-up catalogs: 'Sand Wyrm' is new; the types were fetched once."""
    day = lambda n: dt.datetime(2024, 1, n)
    catalogs = spark.createDataFrame([
        ("card-types", day(1), ["Beast"]), ("beast-types", day(1), ["Bear", "Wyrm"]), ("beast-types", day(2), ["Bear", "Wyrm"]),
        ("beast-types", day(3), ["Wyrm", "Sand Wyrm", "Bear", "Bear"])], "catalog string, fetched_at timestamp, data array<string>")
    terms = lambda c: taxonomy.TermSets.from_taxonomy(taxonomy.build_taxonomy(c))
    old, new = terms(taxonomy.earlier_fetch(catalogs)), terms(catalogs)
    assert old == taxonomy.TermSets((), ("Beast",), ("Bear", "Wyrm"))
    lines = spark.createDataFrame([(1, "Beast — Sand Wyrm"), (2, "Beast — Bear Wyrm"), (3, None), (4, "")], "id int, line string")
    assert [tuple(r) for r in taxonomy.changed_tags(lines, "line", "id", old, new).collect()] == [
        (1, [], [], ["Beast"], ["Beast"], ["Wyrm"], ["Sand Wyrm"])]
    assert taxonomy.changed_tags(lines, "line", "id", new, new).isEmpty()


def test_changed_tags_complete_the_old_ones(spark, sf001):
    changed = printings.retag_after_catalog_update(spark, sf001)
    kinds = ("supertypes", "types", "subtypes")
    catalogs = taxonomy.earlier_fetch(read_table(spark, sf001, "type_catalogs"))
    terms = taxonomy.TermSets.from_taxonomy(taxonomy.build_taxonomy(catalogs))
    before = taxonomy.tag_type_line(printings.current_printings(spark, sf001, ["type_line"]), "type_line", terms).select("print_id", *kinds)
    again = before.join(changed, "print_id", "left_anti").unionByName(changed.select("print_id", *[F.col(f"new_{k}").alias(k) for k in kinds]))
    now = printings.tag_type_lines(spark, sf001)
    assert again.exceptAll(now).isEmpty() and now.exceptAll(again).isEmpty()
    assert changed.count() == before.exceptAll(now).count() > 0


def test_only_the_last_stored_url_counts(spark):
    """Made-up attempts on five targets."""
    at = lambda n: dt.datetime(2024, 1, n)
    manifest = spark.createDataFrame([("a", 0, "a.png", "u?2"), ("b", 0, "b.png", "u?2"), ("c", 0, "c.png", "u?2"), ("d", 1, "d.png", "u?2"), ("e", 0, None, None)],
                                     "print_id string, face_index int, path string, url string")
    log = spark.createDataFrame([
        (1, "a", "a.png", "u?2", "fetched", at(1)), (2, "a", "a.png", "u?1", "fetched", at(2)), (3, "a", "a.png", "u?2", "skipped_existing", at(3)),
        (4, "b", "b.png", "u?1", "fetched", at(1)), (5, "b", "b.png", "u?2", "fetched", at(1)), (6, "c", "c.png", "u?1", "fetched", at(1)),
        (7, "d", "d.png", "u?1", "http_error", at(1)), (8, "e", None, "u?1", "fetched", at(1))],
        "attempt_id bigint, print_id string, path string, url string, outcome string, attempted_at timestamp")
    listing = spark.createDataFrame([("a.png",), ("a.png",), ("b.png",), ("d.png",), (None,)], "path string")
    assert [tuple(r) for r in outdated_files(manifest, listing, log).collect()] == [("a", 0, "a.png", "u?1", "u?2", at(2))]


def test_published_printings_come_back_clean(spark, sf001):
    found = sheets.publish_and_clean_printings(spark, sf001)
    text = [c for c in sheets.EXPORT_COLUMNS if c != "cmc"]
    assert dict(found.dtypes) == {c: "double" if c == "cmc" else "string" for c in sheets.EXPORT_COLUMNS}
    complete = read_table(spark, sf001, "card_printings").select(sheets.export_columns()).where(
        " and ".join(f"`{c}` != ''" for c in sheets.EXPORT_COLUMNS)).distinct()
    n, kept = complete.count(), found.count()
    assert n - math.ceil(0.3 * read_table(spark, sf001, "card_printings").count()) <= kept < n
    assert found.select(text).exceptAll(complete.select(text)).isEmpty()
    assert found.distinct().count() == kept and found.dropna().count() == kept
    train = sheets.published_table(spark, sf001, "train").dropna()
    low, high = train.agg(F.min(F.col("cmc").cast("double")), F.max(F.col("cmc").cast("double"))).first()
    wanted = train.distinct().withColumn("cmc", (F.col("cmc").cast("double") - low) / (high - low))
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    assert sheets.published_table(spark, sf001, "processed").count() == kept


def test_charts_count_the_stored_cards(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(end_to_end, "run_folder", lambda *_: f"{scratch}/run")
    found = {(r.chart, r.value): r.rows for r in end_to_end.analyse_stored_cards(spark, sf001).collect()}
    rows = prepare_rows(spark.read.parquet(f"{scratch}/run/metadata").withColumnRenamed("print_id", "meta_id")).collect()
    families = ("color", "color_identity", "type", "supertype")
    spelling = {}
    for r in rows:
        for fam in families:
            for token in r[f"_list_{fam}"]:
                spelling[fam, token.lower()] = min(token, spelling.get((fam, token.lower()), token))
    wanted = Counter()
    for r in rows:
        wanted.update((c, str(r[c])) for c in ("num_colors", "num_types", "num_supertypes", "rarity_numeric") if r[c] is not None)
        wanted.update({(fam, spelling[fam, t.lower()]) for fam in families for t in r[f"_list_{fam}"]})
        wanted["cmc", str(math.trunc(r.cmc))] += 1
    costs = [int(v) for chart, v in wanted if chart == "cmc"]
    assert found == dict(wanted) | {("cmc", str(c)): wanted["cmc", str(c)] for c in range(min(costs), max(costs) + 1)}
    features, split = (spark.read.parquet(f"{scratch}/run/{t}") for t in ("features", "split"))
    assert dict(features.dtypes)["cmc"] == "bigint" and features.count() == len(rows)
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "test"}
