"""Score texts by a weighted lexicon of word beginnings.

Texts are folded first: case, accents' look-alike letters of other scripts, and
digits or signs that stand for letters.  An Aho-Corasick automaton then finds
every lexicon entry that begins a word, less those inside an exception phrase.
The weights found are divided by the text's length, and the score compares that
density with the one that separates labelled texts best.

Lexicon and exceptions are learned from labels: an entry is a word beginning
that is frequent among toxic texts and rare among others, so that it also covers
inflected forms.  Words too short for that are entries as a whole, and scripts
written without spaces have short letter runs, found anywhere.  An exception is an entry with the word before or after it
which is found mostly in harmless texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raritas.llm.tables import store

#: Letters of other scripts, digits and signs that pass for Latin letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "з": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "@": "a", "$": "s",
}
#: Invisible characters put between letters.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

#: Lengths of word beginnings tried as entries.
SHORTEST, LONGEST = 4, 14
#: Longest letter run tried as an entry in scripts without spaces.
LONGEST_RUN = 4
#: Labelled texts an entry or exception must occur in; fewer are no evidence.
SUPPORT = 3
#: Labelled toxic texts that have an entry, at least, for each harmless one, after levelling both classes.
ODDS = 8.0

#: Labels a lexicon is learned from, about, at most: enough for its entries, and few enough to send to every task.
LABELS = 150_000

_FOLD = [*LOOK_ALIKES.items(), *((c, "") for c in INVISIBLE)]
_WORD = re.compile(r"[^\W\d_]+")
#: Thai, Lao, Burmese, Khmer, kana and Han, with their vowel signs.
_UNSPACED = re.compile("[\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1780-\u17d3\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


def fold(text: str) -> str:
    """Lower case, look-alikes and digits as Latin letters, invisible characters gone."""
    text = text.lower()
    # Most texts hold few of these, and looking for one that is absent takes almost no time.
    for seen, meant in _FOLD:
        text = text.replace(seen, meant)
    return text


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases in which they are harmless, and the density that scores 0.5."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    even: float = 1e-4
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def hits(self, folded: str) -> Iterator[tuple[str, str, str]]:
        """Entries that begin a word, with the phrases formed by the word before and after."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for entry in self.weights:
                self.automaton.add_word(entry, entry)
            if self.weights:
                self.automaton.make_automaton()
        if not self.weights:
            return
        for end, entry in self.automaton.iter(folded):
            start = end + 1 - len(entry)
            if not _UNSPACED.match(entry) and (start and folded[start - 1].isalpha() or len(entry) < SHORTEST and folded[end + 1:end + 2].isalpha()):
                continue
            after = _WORD.match(folded, start)
            follow = _WORD.search(folded, after.end()) if after else None
            yield entry, f"{_word_before(folded, start)} {entry}", f"{entry} {follow[0] if follow else ''}"

    def density(self, text: str | None) -> float:
        """Weight found in a text for each of its words."""
        folded = fold(text or "")
        weight = sum(self.weights[e] for e, a, b in self.hits(folded) if a not in self.exceptions and b not in self.exceptions)
        return weight / _length(folded) if weight else 0.0

    def score(self, density: float) -> float:
        """0 to 1; 0.5 at the separating density."""
        return density / (density + self.even)


def _word_before(text: str, at: int) -> str:
    """The last whole word that ends before ``at``."""
    while at and not text[at - 1].isalpha():
        at -= 1
    end = at
    while at and text[at - 1].isalpha():
        at -= 1
    return text[at:end]


def _length(folded: str) -> int:
    """Words of a text, whatever separates them; in scripts without spaces two letters count as one."""
    return len(folded.split()) + sum(len(run) // 2 for run in _UNSPACED.findall(folded))


def _beginnings(text: str | None) -> set[str]:
    folded = fold(text or "")
    words = {w[:LONGEST] for w in _WORD.findall(folded) if not _UNSPACED.match(w)}
    runs = {r[i:i + n] for r in _UNSPACED.findall(folded) for n in range(1, LONGEST_RUN + 1) for i in range(len(r) - n + 1)}
    return {w[:n] for w in words for n in range(min(SHORTEST, len(w)), len(w) + 1)} | runs


def _shortest(entry: str) -> int:
    """Length from which beginnings of ``entry`` are entries that cover it."""
    return 1 if _UNSPACED.match(entry) else SHORTEST


@dataclass
class _Counts:
    """Labelled texts in all, and those that hold each entry."""

    toxic: dict[str, int]
    harmless: dict[str, int]
    n_toxic: int
    n_harmless: int

    def odds(self, entry: str) -> float:
        return ((self.toxic[entry] + 0.5) / (self.n_toxic + 1)) / ((self.harmless.get(entry, 0) + 0.5) / (self.n_harmless + 1))

    def tells(self, entry: str, seen: int) -> bool:
        """Whether ``seen`` toxic texts are more than chance finds among so many entries."""
        other = self.harmless.get(entry, 0)
        expected = (seen + other) * self.n_toxic / (self.n_toxic + self.n_harmless)
        gain = 2 * sum(n * math.log(n / e) for n, e in ((seen, expected), (other, seen + other - expected)) if n)
        return seen > expected and self.odds(entry) >= ODDS and gain >= 2 * math.log(len(self.toxic) + 1)


def _choose(counts: _Counts) -> dict[str, float]:
    """Weights of the entries that tell toxic texts, each as general as it can be without losing precision."""
    toxic = counts.toxic
    good = {e for e in toxic if counts.tells(e, toxic[e])}
    children: dict[str, list[str]] = {}
    for entry in good:
        if len(entry) > _shortest(entry):
            children.setdefault(entry[:-1], []).append(entry)
    chosen: dict[str, float] = {}
    for entry in good:
        if any(entry[:n] in good for n in range(_shortest(entry), len(entry))):
            continue
        # Lengthen while one continuation covers most of the texts: the entry is then the word, not a chance beginning.
        longer = entry
        while follow := [c for c in children.get(longer, []) if toxic[c] >= 0.9 * toxic[entry]]:
            longer = max(follow, key=lambda c: (toxic[c], c))
        chosen[longer] = math.log(counts.odds(longer))
    return chosen


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = LABELS, id_column: str = "doc_id", label_column: str = "toxic",
                   text_column: str = "text") -> DataFrame:
    """``toxic, text`` of the rows of ``docs`` that have a label 0 or 1, written once for all passes over them.

    Of more than ``most`` distinct labels a share is drawn by a hash of the id, so
    that about ``most`` are left.  Null ids have no label; repeated labels count once.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).distinct()
    n = known.count()
    drawn = known.where(F.pmod(F.xxhash64("id", F.lit(13)), F.lit(1 << 30)) < F.lit(int(min(1.0, most / max(1, n)) * (1 << 30))))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.join(F.broadcast(drawn), "id").select("toxic", "text")
    return store(found.repartition(1 + min(n, most) // 2000), "labelled_texts")


def learn_lexicon(labelled: DataFrame, label_column: str = "toxic", text_column: str = "text") -> Lexicon:
    """Entries, exceptions and the separating density, from all rows with label 0 or 1."""
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(F.col(label_column).cast("int").alias("label"), F.col(text_column).alias("text"))
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    n_toxic, n_harmless = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_harmless:
        return Lexicon({})
    spark = labelled.sparkSession

    def entries(known: set[str] | None):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    found.update(_beginnings(text) if known is None else known.intersection(_beginnings(text)))
                if len(found) > 500_000:
                    yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["entry", "n"])
                    found.clear()
            yield pa.record_batch([pa.array(list(found.keys()), pa.string()), pa.array(list(found.values()), pa.int64())], ["entry", "n"])
        return count

    def totals(label: int, known: set[str] | None, least: float) -> dict[str, int]:
        counted = rows.where(F.col("label") == label).select("text").mapInArrow(entries(known), "entry string, n long")
        return {r.entry: r.n for r in counted.groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toLocalIterator()}

    toxic = totals(1, None, SUPPORT)
    counts = _Counts(toxic, totals(0, set(toxic), 1), n_toxic, n_harmless)
    lexicon = Lexicon(_choose(counts))
    shared = spark.sparkContext.broadcast(lexicon.weights)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(shared.value)
        for batch in batches:
            found: Counter[tuple[str, str, int]] = Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update({(entry, phrase, label) for entry, *pair in own.hits(fold(text or "")) for phrase in pair})
            entries, named, labels = zip(*found) if found else ((), (), ())
            yield pa.record_batch([pa.array(entries, pa.string()), pa.array(named, pa.string()), pa.array(labels, pa.int32()),
                                   pa.array(list(found.values()), pa.int64())], ["entry", "phrase", "label", "n"])

    contexts = store(rows.mapInArrow(phrases, "entry string, phrase string, label int, n long").groupBy("entry", "phrase").agg(
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("harmless"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic")), "phrases")
    # Copies of one toxic text repeat its rare words, but always after the same word; they count once.
    apart = contexts.where((F.col("toxic") > 0) & F.col("phrase").endswith(F.concat(F.lit(" "), "entry"))).groupBy("entry").count()
    varied = {r["entry"]: r["count"] for r in apart.toLocalIterator()}
    lexicon = Lexicon({e: w for e, w in lexicon.weights.items() if counts.tells(e, min(toxic[e], varied.get(e, 0)))})
    # Harmless texts that hold a phrase must be as large a share of theirs as an entry's toxic ones.
    exceptions = contexts.where((F.col("harmless") >= SUPPORT) & (
        F.col("harmless") / n_harmless > ODDS * (F.col("toxic") + 0.5) / n_toxic)).select("phrase")
    lexicon.exceptions = frozenset(r.phrase for r in exceptions.toLocalIterator())
    lexicon.even = _separate(rows, lexicon)
    return lexicon


def _separate(rows: DataFrame, lexicon: Lexicon) -> float:
    """The density with the fewest labelled texts on the wrong side, from counts on a fixed logarithmic scale."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shared.value.density(t) for t in batch.column(1).to_pylist()])
            steps = np.where(found > 0, np.round(10 * np.log2(np.maximum(found, 1e-12))), -400)
            yield pa.record_batch([batch.column(0), pa.array(steps.astype(np.int32))], ["label", "step"])

    steps = rows.mapInArrow(place, "label int, step int").groupBy("step").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("toxic"), F.count(F.when(F.col("label") == 0, 1)).alias("harmless")).toPandas().sort_values("step")
    if steps.empty:
        return lexicon.even
    below = steps["toxic"].cumsum() + steps["harmless"].sum() - steps["harmless"].cumsum()
    last = int(np.argmin(below.to_numpy()))
    here = int(steps["step"].iloc[last])
    above = int(steps["step"].iloc[last + 1]) if last + 1 < len(steps) else here + 10
    # Between the two steps, nearer to the toxic one if the other side found nothing at all.
    return 2.0 ** ((above - 10 if here == -400 else (here + above) / 2) / 10)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, density, score`` for each row of ``docs``.

    Null and empty texts, and texts without an entry, score 0.  Scores grow with the
    weight of the entries found per word; 0.5 and more means toxic.  Repeated rows
    and null ids keep a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.density(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.float64()), pa.array([shared.value.score(d) for d in found], pa.float64())],
                                  ["id", "density", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        score, f"id {kind}, density double, score double").withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose texts score below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(shared.value.density(t)) < 0.5 for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
