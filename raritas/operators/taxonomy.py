"""Type taxonomy: built from raw term catalogs, used to tag type lines.

The taxonomy is a small dimension table ``(kind, category, term)``.  Tagging
inlines its terms into the expression as ``IN`` sets (hash lookups after
Catalyst's ``OptimizeIn``), so tagging a column is one projection with no
shuffle.  The term count is checked against ``MAX_TERMS`` before it is
collected.

Tagging a type line:

1. trim; every '-', '–' or '—' with the white space around it becomes ' — ';
2. split into faces at '//' (with surrounding white space);
3. per face, the head is the text before the first '—' and the tail the rest;
4. head words are supertypes, else types, else ignored;
5. tail words are scanned left to right: a known two-word subtype is taken
   and both words are skipped, else a known one-word subtype is taken, else
   the word is skipped (so hyphenated terms never match);
6. faces are concatenated in order, dropping terms already taken from an
   earlier face; repeats within one face stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Catalogs whose terms fan out to several subtype categories.
FAN_OUT_CATEGORIES = {"spell-types": ("Spell", "Ritual")}

#: Catalog names for the two flat kinds.
SUPERTYPE_CATALOG = "supertypes"
TYPE_CATALOG = "card-types"

#: Bound on taxonomy terms inlined into tagging expressions.
MAX_TERMS = 100000

_WS = r"(?U)\s"


def newest_fetch(catalogs: DataFrame) -> DataFrame:
    """Rows of each catalog's newest fetch (ties: all tied fetches)."""
    newest = catalogs.groupBy("catalog").agg(F.max("fetched_at").alias("_newest"))
    return catalogs.join(newest, "catalog").where(F.col("fetched_at") == F.col("_newest")) \
        .drop("_newest")


def earlier_fetch(catalogs: DataFrame) -> DataFrame:
    """Rows of each catalog's fetch before the newest, or of its only fetch."""
    newest = newest_fetch(catalogs)
    older = newest_fetch(catalogs.join(newest.select("catalog", "fetched_at"), ["catalog", "fetched_at"], "left_anti"))
    return older.unionByName(newest.join(older.select("catalog"), "catalog", "left_anti"))


def build_taxonomy(catalogs: DataFrame,
                   fan_out: Mapping[str, Sequence[str]] = FAN_OUT_CATEGORIES) -> DataFrame:
    """Distinct (kind, category, term) from the newest fetch of each catalog."""
    catalog = F.col("catalog")
    stem = F.regexp_extract(catalog, r"^(.*)-types$", 1)
    default_category = F.concat(F.upper(F.substring(stem, 1, 1)), F.substring(stem, 2, 1 << 30))
    fan = None
    for name, cats in fan_out.items():
        arr = F.array(*[F.lit(c) for c in cats])
        fan = F.when(catalog == name, arr) if fan is None else fan.when(catalog == name, arr)
    categories = (fan.otherwise(F.array(default_category)) if fan is not None
                  else F.array(default_category))
    kinds = (F.when(catalog == SUPERTYPE_CATALOG, F.struct(F.lit("supertype").alias("kind"),
                                                           F.array(F.lit(None).cast("string")).alias("cats")))
             .when(catalog == TYPE_CATALOG, F.struct(F.lit("type").alias("kind"),
                                                     F.array(F.lit(None).cast("string")).alias("cats")))
             .otherwise(F.struct(F.lit("subtype").alias("kind"), categories.alias("cats"))))
    rows = newest_fetch(catalogs).select(kinds.alias("k"), F.explode("data").alias("term"))
    return rows.where(F.col("term").isNotNull() & (F.col("term") != "")).select(
        F.col("k.kind").alias("kind"), F.explode("k.cats").alias("category"), "term").distinct()


def taxonomy_documents(taxonomy: DataFrame) -> DataFrame:
    """One document row per (kind, category): its sorted term list."""
    return taxonomy.groupBy("kind", "category").agg(
        F.array_sort(F.collect_set("term")).alias("terms"))


@dataclass(frozen=True)
class TermSets:
    supertypes: tuple[str, ...]
    types: tuple[str, ...]
    subtypes: tuple[str, ...]

    @classmethod
    def from_taxonomy(cls, taxonomy: DataFrame, max_terms: int = MAX_TERMS) -> "TermSets":
        rows = taxonomy.select("kind", "term").distinct().orderBy("kind", "term") \
            .limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            raise ValueError(f"taxonomy holds more than {max_terms} terms")
        pick = lambda k: tuple(sorted({r["term"] for r in rows if r["kind"] == k}))
        return cls(pick("supertype"), pick("type"), pick("subtype"))


def _member(word: Column, terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(False)
    return F.coalesce(word.isin(*terms), F.lit(False))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _WS + "+", -1), lambda w: w != "")


def normalise_type_line(c: Column) -> Column:
    trimmed = F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")
    return F.regexp_replace(trimmed, rf"{_WS}*[-–—]{_WS}*", " — ")


def face_parts(c: Column) -> Column:
    """Array of struct(head words, tail words) per face of a type line."""
    faces = F.split(normalise_type_line(c), rf"{_WS}*//{_WS}*", -1)

    def part(face):
        pieces = F.split(face, "—", 2)
        tail = F.coalesce(F.try_element_at(pieces, F.lit(2)), F.lit(""))
        return F.struct(_words(pieces[0]).alias("head"), _words(tail).alias("tail"))
    return F.transform(faces, part)


def greedy_subtypes(words: Column, subtypes: Sequence[str]) -> Column:
    """struct(taken, skipped) of a left-to-right two-word-first subtype scan."""
    n = F.size(words)
    empty = F.array().cast("array<string>")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    init = F.struct(empty.alias("taken"), empty.alias("skipped"), F.lit(False).alias("consumed"))

    def step(acc, i):
        word = F.element_at(words, i + 1)
        pair = F.concat(word, F.lit(" "), F.try_element_at(words, i + 2))
        keep = lambda taken, skipped, consumed: F.struct(
            taken.alias("taken"), skipped.alias("skipped"), F.lit(consumed).alias("consumed"))
        return (F.when(acc["consumed"], keep(acc["taken"], acc["skipped"], False))
                .when(_member(pair, subtypes),
                      keep(F.concat(acc["taken"], F.array(pair)), acc["skipped"], True))
                .when(_member(word, subtypes),
                      keep(F.concat(acc["taken"], F.array(word)), acc["skipped"], False))
                .otherwise(keep(acc["taken"], F.concat(acc["skipped"], F.array(word)), False)))
    return F.aggregate(idx, init, step)


def _merge_faces(per_face: Column, field: str) -> Column:
    empty = F.array().cast("array<string>")
    return F.aggregate(per_face, empty, lambda acc, f: F.concat(
        acc, F.filter(f[field], lambda x: ~F.array_contains(acc, x))))


def tag_faces(c: Column, terms: TermSets) -> Column:
    """Per face: supertypes, types, subtypes taken and the unknown words."""
    def tag(face):
        head, tail = face["head"], face["tail"]
        scan = greedy_subtypes(tail, terms.subtypes)
        return F.struct(
            F.filter(head, lambda w: _member(w, terms.supertypes)).alias("supertypes"),
            F.filter(head, lambda w: ~_member(w, terms.supertypes)
                     & _member(w, terms.types)).alias("types"),
            scan["taken"].alias("subtypes"),
            F.filter(head, lambda w: ~_member(w, terms.supertypes)
                     & ~_member(w, terms.types)).alias("unknown_head"),
            scan["skipped"].alias("unknown_tail"))
    return F.transform(face_parts(c), tag)


def tag_type_line(df: DataFrame, col: str, terms: TermSets) -> DataFrame:
    """Add supertypes, types and subtypes arrays; a null line gives empties."""
    faces = F.when(F.col(col).isNotNull(), tag_faces(F.col(col), terms))
    empty = F.array().cast("array<string>")
    return df.withColumn("_faces", faces).select(
        *df.columns,
        *[F.coalesce(_merge_faces(F.col("_faces"), k), empty).alias(k)
          for k in ("supertypes", "types", "subtypes")])


def changed_tags(df: DataFrame, col: str, key: str, old: TermSets, new: TermSets) -> DataFrame:
    """Old and new tags of the rows whose type line reads differently with the new terms."""
    kinds = ("supertypes", "types", "subtypes")
    tagged = df.select(key, col)
    for age, terms in (("old", old), ("new", new)):
        tagged = tag_type_line(tagged, col, terms).withColumnsRenamed({k: f"{age}_{k}" for k in kinds})
    both = F.struct(*[F.col(f"{age}_{k}") for k in kinds for age in ("old", "new")])
    # Filtering inside the array keeps Catalyst from tagging once for the filter and again for the result.
    old_tags, new_tags = (lambda t, age=age: F.struct(*[t[f"{age}_{k}"].alias(k) for k in kinds]) for age in ("old", "new"))
    return tagged.select(key, F.inline(F.filter(F.array(both), lambda t: old_tags(t) != new_tags(t))))


def unknown_words(df: DataFrame, col: str, terms: TermSets, key: str) -> DataFrame:
    """Per (part, word): distinct rows where tagging could not use the word."""
    faces = tag_faces(F.col(col), terms)
    words = df.where(F.col(col).isNotNull()).select(key, faces.alias("f")).select(
        key, F.array_distinct(F.flatten(F.transform("f", lambda x: x["unknown_head"]))).alias("h"),
        F.array_distinct(F.flatten(F.transform("f", lambda x: x["unknown_tail"]))).alias("t"))
    long = words.select(key, F.inline(F.array(
        F.struct(F.lit("head").alias("part"), F.col("h").alias("ws")),
        F.struct(F.lit("tail").alias("part"), F.col("t").alias("ws")))))
    return long.select(key, "part", F.explode("ws").alias("word")) \
        .groupBy("part", "word").agg(F.count(F.lit(1)).cast("bigint").alias("printings"))
