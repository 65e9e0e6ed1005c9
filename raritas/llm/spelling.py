"""Group spelling variants: words that differ by one letter, under their most frequent form.

The vocabulary becomes a minimal acceptor.  Composed with a transducer that makes
one edit, and with the acceptor again, it accepts exactly the pairs of words one
edit apart, which a walk through common states lists without comparing words.

Words are dealt to partitions by length and by what surrounds the edit: at first
all words of a length form one partition, whose edit may be anywhere.  A partition
with too many words is cut into two, with the edit in the first or the second half
of its places, and the rest of the word becomes part of the key.  Each pair has one
place where its words first differ, so it is found in exactly one partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raritas.llm.tables import sorted_groups, store

#: Words of one partition, at most, unless its edit has a single place left.
WORDS = 50_000
#: Distinct words a task holds before it passes on their counts.
HELD = 500_000

#: Latin-1 letters, A-Z lower-cased; every other character separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Maximal runs of ``[A-Za-z\\u00C0-\\u00FF]``, A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3, text_column: str = "text") -> DataFrame:
    """``word, n`` for the words of at least ``shortest`` letters that occur ``least`` times in all texts.

    Null and empty texts have no words.  Repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= shortest]
            found.clear()
            return pa.record_batch([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(words_of(text or ""))
                if len(found) > HELD:
                    yield rows()
        yield rows()

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Acceptors:
    """Minimal acceptors of sorted word lists that share their equal states.

    A state maps each letter to the next state and to the number of accepted words
    that come before that letter, so a path also gives the place of its word in the
    list.  The empty letter leads to ``END``.
    """

    END = -1

    def __init__(self) -> None:
        self.states: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []
        self._known: dict[tuple[tuple[str, int], ...], int] = {}

    def _state(self, steps: list[tuple[str, int]]) -> int:
        key = tuple(steps)
        if key not in self._known:
            places, total = {}, 0
            for letter, to in steps:
                places[letter] = to, total
                total += 1 if to == self.END else self.sizes[to]
            self._known[key] = len(self.states)
            self.states.append(places)
            self.sizes.append(total)
        return self._known[key]

    def add(self, words: list[str]) -> int:
        """The first state of an acceptor of ``words``, which are distinct and ascend."""
        ahead: list[list[tuple[str, int]]] = [[]]
        last = ""

        def close(keep: int) -> None:
            while len(ahead) > keep + 1:
                steps = ahead.pop()
                ahead[-1].append((last[len(ahead) - 1], self._state(steps)))

        for word in words:
            keep = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(keep)
            ahead += [[] for _ in word[keep:]]
            ahead[-1].append(("", self.END))
            last = word
        close(0)
        return self._state(ahead[0])

    def _common(self, p: int, q: int, i: int, j: int, found: tuple[list[int], list[int]]) -> None:
        """Add the places of all endings that both states accept, counted from ``i`` and ``j``."""
        ahead = [(p, q, i, j)]
        while ahead:
            p, q, i, j = ahead.pop()
            if p == q:
                n = 1 if p == self.END else self.sizes[p]
                found[0].extend(range(i, i + n))
                found[1].extend(range(j, j + n))
            elif p != self.END and q != self.END:
                other = self.states[q]
                for letter, (to, a) in self.states[p].items():
                    if letter in other:
                        ahead.append((to, other[letter][0], i + a, j + other[letter][1]))

    def replaced(self, start: int) -> tuple[list[int], list[int]]:
        """Places of the pairs, in the list of ``start``, that differ in one letter."""
        found: tuple[list[int], list[int]] = [], []
        ahead = [(start, 0)]
        while ahead:
            state, i = ahead.pop()
            steps = [(to, i + a) for to, a in self.states[state].values() if to != self.END]
            ahead += steps
            for k, (p, a) in enumerate(steps):
                for q, b in steps[k + 1:]:
                    self._common(p, q, a, b, found)
        return found

    def inserted(self, start: int, longer: int, at_end: bool) -> tuple[list[int], list[int]]:
        """Places of the pairs where a word of ``longer`` has one letter more than one of ``start``.

        The letter counts where the words first differ; ``at_end`` admits the end of the shorter word.
        """
        found: tuple[list[int], list[int]] = [], []
        ahead = [(start, longer, 0, 0)]
        while ahead:
            p, q, i, j = ahead.pop()
            own = self.states[p]
            for extra, (to, b) in self.states[q].items():
                if to == self.END:
                    continue
                if extra in own:
                    ahead.append((own[extra][0], to, i + own[extra][1], j + b))
                after = self.states[to]
                for letter, (rest, a) in own.items():
                    if letter != extra and letter in after and (letter or at_end):
                        self._common(rest, after[letter][0], i + a, j + b + after[letter][1], found)
        return found


def near_words(words: list[str], longer: list[str], at_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs one edit apart with a word of ``words`` first, as places in ``words + longer``."""
    both = Acceptors()
    start = both.add(words)
    a, b = both.replaced(start)
    c, d = both.inserted(start, both.add(longer), at_end) if longer else ([], [])
    return np.array(a + c, np.int64), np.concatenate((np.array(b, np.int64), np.array(d, np.int64) + len(words)))


def _deal(words: DataFrame, most: int) -> DataFrame:
    """Words with their partition: length ``m`` of the shorter word, places ``lo`` to ``hi`` of the edit, and the ``rest``."""
    def cut(rows: DataFrame, windows) -> DataFrame:
        return rows.select("word", "n", "longer", "m", F.explode(windows).alias("w")).select(
            "word", "n", "longer", "m", "w.lo", "w.hi",
            F.concat(F.substring("word", 1, F.col("w.lo")), F.lit(" "), F.right("word", F.col("m") - F.col("w.hi"))).alias("rest"))

    group, size = ["m", "lo", "hi", "rest"], F.length("word")
    own = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit(False).alias("longer"), size.alias("m")), F.struct(F.lit(True).alias("longer"), (size - 1).alias("m")))).alias("role"))
    dealt = store(cut(own.select("word", "n", "role.*"), F.array(F.struct(F.lit(0).alias("lo"), F.col("m").alias("hi")))), "spelling_parts")
    done = None
    while True:
        crowded = store(dealt.where("hi - lo > 1").groupBy(group).count().where(F.col("count") > most).select(group), "crowded_parts")
        if crowded.isEmpty():
            return done.unionByName(dealt) if done else dealt
        ready = dealt.join(crowded, group, "left_anti").select(dealt.columns)
        done = done.unionByName(ready) if done else ready
        middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
        dealt = store(cut(dealt.join(crowded, group, "left_semi"), F.array(
            F.struct("lo", middle.alias("hi")), F.struct(middle.alias("lo"), "hi"))), "spelling_parts")


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def work(group: pa.Table) -> Iterator[pa.RecordBatch]:
        if group.num_rows < 2 or group["longer"][0].as_py():
            return
        m, lo, hi = (group[c][0].as_py() for c in ("m", "lo", "hi"))
        words, counts = group["word"].to_pylist(), group["n"].to_numpy()
        shorter = group.num_rows - int(group["longer"].to_numpy().sum())
        inner = [w[lo:len(w) - (m - hi)] for w in words]
        a, b = near_words(inner[:shorter], inner[shorter:], hi == m)
        if not len(a):
            return
        a, b = np.concatenate((a, b)), np.concatenate((b, a))
        # The best neighbour is the most frequent one, then the first by code points.
        order = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        best = np.full(len(words), len(words))
        np.minimum.at(best, a, rank[b])
        near = np.bincount(a, minlength=len(words))
        own = np.flatnonzero(near)
        form = order[best[own]]
        yield pa.record_batch([pa.array([words[i] for i in own]), pa.array(near[own]), pa.array([words[i] for i in form]), pa.array(counts[form])],
                              ["word", "n_near", "form", "form_n"])

    yield from sorted_groups(batches, ["m", "lo", "hi", "rest"], work)


def spelling_variants(words: DataFrame, most: int = WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words(word, n)``.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other; ``n_near`` counts them.  ``form`` is the near word of largest ``n``, ties by
    code points, if it occurs at least twice as often as the word itself, else null.
    ``root`` is where following forms ends, the word itself if it has none.  Words are
    distinct and not null, as ``count_words`` gives them.
    """
    words = store(words.select("word", "n"), "words")
    dealt = _deal(words, most)
    group = ["m", "lo", "hi", "rest"]
    pairs = dealt.repartition(*group).sortWithinPartitions(*group, "longer", "word").select(*group, "longer", "word", "n").mapInArrow(
        _compose, "word string, n_near long, form string, form_n long")
    near = pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    chosen = F.col("best.order") <= -2 * F.col("n")
    found = store(words.join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.order")).alias("form_n")), "spelling_forms")
    roots = _follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(ways: DataFrame) -> DataFrame:
    """The last word on the way from each ``word``; every round doubles the steps taken.

    A form is at least twice as frequent as its word, so ways are short and never closed.
    """
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = store(ways.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
