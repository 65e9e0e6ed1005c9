"""A log-bilinear neural language model over a whole corpus, trained in numpy.

Words that make up at least ``FREQUENT`` of all training tokens, and the end of a
text, are predicted one by one; the others by a group that their last letters
choose, a class of that group, and then as a word of that class.  The model
combines learned vectors of the last two predicted items linearly and compares
the result with an output vector of each item, class and word.  Training of items
uses noise-contrastive estimation, so no step sums over all of them; scores are
normalised exactly, by one batched matrix product for each distinct context.

Classes and the words in each both grow with the square root of the vocabulary,
so a choice stays cheap.  Class vectors belong to the model that every task gets.
Word vectors can outgrow it: all places of a class's words go to one task, which
learns their vectors and sends back how likely each text's words are.

Counts and training cover all training texts.  Texts are dealt to groups of a fixed
size by a hash, so a group is the same however the table was split.  A model is
trained on each group from a common start, and the models are averaged by their
numbers of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raritas.llm.chunks import RANGE_BYTES, Chunk, count_everywhere, free_numbers, opened, pack, press_numbers, totals_of, with_totals
from raritas.llm.tables import sorted_groups, store
from raritas.llm.words import lower_ascii, mix, word_bounds, word_codes

FREQUENT = 1 / 2000
GROUPS = 128
WIDTH = 16
CONTEXT = 2
NOISE = 40
BATCH = 2048
RATE = 0.15
#: Times a word must occur in training to get a vector; rarer words of a class share one.
LEAST = 3
CHOICE_RATE = 0.2
#: Text of one group to train on, about.
GROUP_BYTES = 24 << 20

_GROUP = np.uint64(GROUPS - 1)
END = np.uint64(0xE2D << 40)  # its group is 0


def tokens_of(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a chunk's tokens with an end after each text, and each token's text.

    The lowest bits of a key are the word's group, from its last two bytes.
    """
    raw = lower_ascii(chunk.raw)
    starts, ends = word_bounds(raw)
    counts = np.diff(np.searchsorted(starts, chunk.ends), prepend=0)  # words of each text
    text = np.repeat(np.arange(len(counts)), counts)
    data = np.frombuffer(raw, np.uint8).astype(np.uint64)
    last = data[ends - 1] | np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.uint64) << np.uint64(8)
    keys = np.full(len(starts) + len(chunk.ends), END, np.uint64)
    keys[np.arange(len(starts)) + text] = word_codes(raw, starts, ends) & ~_GROUP | mix(last) & _GROUP
    return keys, np.repeat(np.arange(len(counts)), counts + 1)


def _trained(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a chunk with their counts in its training texts."""
    keys, text = tokens_of(chunk)
    kinds, at = np.unique(keys, return_inverse=True)
    return kinds, np.bincount(at, weights=chunk.marks[text], minlength=len(kinds)).astype(np.int64)


@dataclass
class Vocabulary:
    """Items the model predicts: frequent keys, then groups; with corpus counts."""

    keys: np.ndarray
    counts: np.ndarray
    group_tokens: np.ndarray
    n_tokens: int
    n_types: int
    #: Binary digits of a class's number inside its group, and the weight of each class by counts.
    class_bits: int
    class_weights: np.ndarray

    def items(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys) + (keys & _GROUP).astype(np.int64))

    @property
    def shares(self) -> np.ndarray:
        """How often each item occurs; never zero."""
        weight = np.concatenate((self.counts, self.group_tokens)) + 0.5
        return weight / weight.sum()


def by_group(keys: np.ndarray) -> np.ndarray:
    """Keys with the group moved to the front, so that a class is a range of them."""
    return keys >> np.uint64(7) | (keys & _GROUP) << np.uint64(57)


def weigh(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of scores, in their place, and the sum of each row.

    Scores are cut to what single precision can add up, far beyond any that training reaches.
    """
    np.clip(scores, -80, 80, out=scores)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


@dataclass
class Choice:
    """An exact softmax over a few items, given context vectors that stay as they are."""

    output: np.ndarray
    bias: np.ndarray
    squares: np.ndarray

    @classmethod
    def start(cls, weights: np.ndarray) -> Choice:
        """By ``weights`` alone, whatever the context."""
        return cls(np.zeros((len(weights), WIDTH), np.float32), np.log(weights / weights.sum()).astype(np.float32),
                   np.ones((len(weights), WIDTH), np.float32))

    def _weights(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A positive weight of each item, and their sums; their ratios are the shares."""
        weights = hidden @ self.output.T
        weights += self.bias
        return weigh(weights)

    def learn(self, hidden: np.ndarray, items: np.ndarray) -> None:
        """One step; steps shorten as a vector has moved more."""
        error, total = self._weights(hidden)
        error *= (-1 / total)[:, None]
        error[np.arange(len(items)), items] += 1
        slope = error.T @ hidden
        self.squares += slope * slope
        slope *= CHOICE_RATE
        slope /= np.sqrt(self.squares)
        self.output += slope

    def log_shares(self, hidden: np.ndarray, items: np.ndarray) -> np.ndarray:
        weights, total = self._weights(hidden)
        return np.log(weights[np.arange(len(items)), items]) - np.log(total)


@dataclass
class Model:
    """Context vectors for each place before a token, output vectors and biases, and output vectors of classes."""

    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    classes: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary) -> Model:
        draw, n = np.random.default_rng(5), len(vocabulary.shares)
        return cls(draw.normal(0, 0.3, (CONTEXT, n, WIDTH)).astype(np.float32), draw.normal(0, 0.3, (n, WIDTH)).astype(np.float32),
                   np.log(vocabulary.shares).astype(np.float32), np.zeros((len(vocabulary.class_weights), WIDTH), np.float32))

    def pack(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.output.ravel(), self.bias, self.classes.ravel()]).astype(np.float64)

    @classmethod
    def unpack(cls, numbers: np.ndarray, n: int) -> Model:
        """The model of ``n`` items that ``pack`` made ``numbers`` of."""
        context, output, bias, classes = np.split(
            numbers.astype(np.float32), [CONTEXT * n * WIDTH, (CONTEXT + 1) * n * WIDTH, (CONTEXT + 1) * n * WIDTH + n])
        return cls(context.reshape(CONTEXT, n, WIDTH), output.reshape(n, WIDTH), bias, classes.reshape(-1, WIDTH))

    def hidden(self, before: np.ndarray) -> np.ndarray:
        return self.context[0][before[:, 0]] + self.context[1][before[:, 1]]

    def choices(self, vocabulary: Vocabulary) -> list[Choice]:
        """The choice of a class in each group; learning it changes this model."""
        found = [Choice.start(w) for w in vocabulary.class_weights.reshape(GROUPS, -1)]
        for choice, own in zip(found, self.classes.reshape(GROUPS, -1, WIDTH)):
            choice.output = own
        return found

    def train(self, before: np.ndarray, items: np.ndarray, shares: np.ndarray, draw: np.random.Generator, rate: float) -> None:
        """One pass over tokens and their contexts by noise-contrastive estimation."""
        chance = np.log(NOISE * shares).astype(np.float32)
        ladder = np.cumsum(shares)
        n = len(shares)
        for begin in range(0, len(items), BATCH):
            was, now = before[begin:begin + BATCH], items[begin:begin + BATCH]
            noise = np.minimum(np.searchsorted(ladder, draw.random(NOISE)), n - 1)
            hidden = self.context[0][was[:, 0]]
            for place in range(1, CONTEXT):
                hidden = hidden + self.context[place][was[:, place]]
            true = (hidden * self.output[now]).sum(axis=1) + self.bias[now] - chance[now]
            false = hidden @ self.output[noise].T + self.bias[noise] - chance[noise]
            up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
            down = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
            step = rate / len(now)
            back = up[:, None] * self.output[now] + down @ self.output[noise]
            # Sums for each item as one product with the batch's 0/1 matrix.
            self.output[noise] += step * 20 * (down.T @ hidden)
            self.bias[noise] += step * 20 * down.sum(axis=0)
            _add(self.output, now, (step * 20) * up[:, None] * hidden)
            self.bias += (step * 20) * np.bincount(now, weights=up, minlength=n).astype(np.float32)
            for place in range(CONTEXT):
                _add(self.context[place], was[:, place], (step * 20) * back)

    def log_shares(self, before: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Natural logarithms of the normalised probabilities of items after their contexts."""
        n = len(self.bias)
        kinds, at = np.unique(before[:, 0] * n + before[:, 1], return_inverse=True)
        hidden = self.context[0][kinds // n] + self.context[1][kinds % n]
        logs = np.empty(len(items), np.float32)
        order = np.argsort(at, kind="stable")
        edges = np.searchsorted(at[order], np.arange(0, len(kinds) + BATCH, BATCH))
        for begin, first, last in zip(range(0, len(kinds), BATCH), edges[:-1], edges[1:]):
            scores = hidden[begin:begin + BATCH] @ self.output.T
            scores += self.bias
            weights, total = weigh(scores)
            own = order[first:last]
            row = at[own] - begin
            logs[own] = np.log(weights[row, items[own]]) - np.log(total)[row]
        return logs


def _by_choice(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of each group's tokens, in batches."""
    order = np.argsort(groups.astype(np.uint8), kind="stable")  # small numbers sort in one pass
    edges = np.concatenate(([0], np.cumsum(np.bincount(groups, minlength=1))))
    for group in np.flatnonzero(edges[1:] > edges[:-1]):
        for begin in range(edges[group], edges[group + 1], BATCH):
            yield int(group), order[begin:min(begin + BATCH, edges[group + 1])]


def choose_words(model: Model, words: np.ndarray, before: np.ndarray, trained: np.ndarray, class_bits: int) -> np.ndarray:
    """Natural logarithms of the probabilities of words inside their classes.

    ``words`` are all places of the classes' words, as ``by_group`` codes them.
    Vectors are learned from the places where ``trained`` holds.  Each class keeps
    room for one unseen word.
    """
    kinds, at = np.unique(words, return_inverse=True)
    counts = np.bincount(at, weights=trained, minlength=len(kinds))
    of = (kinds >> np.uint64(57 - class_bits)).astype(np.int64)
    edges = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1], [True])))
    logs = np.empty(len(words))
    order = np.argsort(at, kind="stable")
    places = np.searchsorted(at[order], edges)
    draw = np.random.default_rng(7)
    for first, last, begin, end in zip(edges[:-1], edges[1:], places[:-1], places[1:]):
        own = counts[first:last]
        named = own >= LEAST
        rest = (own[~named & (own > 0)] + 1).sum() + 1
        item = np.where(named, np.cumsum(named) - 1, named.sum())
        choice = Choice.start(np.append(own[named] + 1, rest))
        inside = np.where(named, 0.0, np.log((own + 1) / rest))
        here = order[begin:end]
        known = draw.permutation(here[trained[here]])
        step = min(BATCH // 2, max(16, len(known) // 64))  # small classes need many steps too
        for i in range(0, len(known), 16 * step):
            now = known[i:i + 16 * step]
            hidden, own_items = model.hidden(before[now]), item[at[now] - first]
            for j in range(0, len(now), step):
                choice.learn(hidden[j:j + step], own_items[j:j + step])
        for i in range(0, len(here), BATCH):
            now = here[i:i + BATCH]
            logs[now] = choice.log_shares(model.hidden(before[now]), item[at[now] - first]) + inside[at[now] - first]
    return logs


def _add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # items are few, and so short numbers sort in two passes
    ranked = rows[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    table[ranked[first]] += np.add.reduceat(values[order], first, axis=0)


def contexts(items: np.ndarray, text: np.ndarray, end: int) -> np.ndarray:
    """The last two items before each token of the same text; the end of a text stands before its start."""
    before = np.full((len(items), CONTEXT), end)
    for place in range(CONTEXT):
        back = place + 1
        same = text[back:] == text[:-back]
        before[back:, place][same] = items[:-back][same]
    return before


def learn_vocabulary(totals: DataFrame, range_bits: int) -> Vocabulary:
    """Frequent items, group and class sums, from the facts kept with the corpus counts of ``2**range_bits`` key ranges."""
    facts = totals.select(F.explode("facts").alias("f")).groupBy("f.key").agg(F.sum("f.n").alias("n"), F.sum("f.types").alias("types")).toPandas()
    sums = facts[facts["key"].between(0, GROUPS - 1)].set_index("key").reindex(range(GROUPS), fill_value=0)
    n_tokens, n_types = int(sums["n"].sum()), int(sums["types"].sum())
    named = facts[~facts["key"].between(0, GROUPS - 1)]
    keys = named["key"].to_numpy(np.int64).view(np.uint64)
    keep = (named["n"].to_numpy() >= FREQUENT * n_tokens) | (keys == END)
    order = np.argsort(keys[keep])
    keys, counts = keys[keep][order], named["n"].to_numpy()[keep][order]
    if END not in keys:
        keys, counts = np.append(keys, END), np.append(counts, 0)
        counts, keys = counts[np.argsort(keys)], np.sort(keys)
    group = (keys & _GROUP).astype(np.int64)
    bits = min(range_bits, max(0, round(np.log2(max(1, n_types / GROUPS)) / 2)))
    inside = totals.select(F.shiftright("part", range_bits - bits).alias("at"), F.explode("facts").alias("f")).where(
        F.col("f.key").between(0, GROUPS - 1)).groupBy("at", "f.key").agg(F.sum(F.col("f.n") + F.col("f.types")).alias("n")).toPandas()
    weights = np.ones(GROUPS << bits)
    weights[(inside["key"].to_numpy(np.int64) << bits) + inside["at"].to_numpy(np.int64)] += inside["n"].to_numpy()
    np.subtract.at(weights, (by_group(keys) >> np.uint64(57 - bits)).astype(np.int64), counts + (counts > 0))
    return Vocabulary(keys, counts, sums["n"].to_numpy() - np.bincount(group, weights=counts, minlength=GROUPS).astype(np.int64),
                      n_tokens, n_types, bits, weights)


def classes_of(vocabulary: Vocabulary, keys: np.ndarray) -> np.ndarray:
    """The number of each word's class inside its group."""
    return (by_group(keys) >> np.uint64(57 - vocabulary.class_bits)).astype(np.int64) & (1 << vocabulary.class_bits) - 1


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    The model learns from the rows where ``training`` holds.  A text's tokens are its
    words, A-Z lower-cased, and one end; null texts have the end alone.  ``n_known``
    counts tokens seen in training, ``base_score`` is the log10 probability by counts
    alone, with one added to each, and ``score`` that of the model.  Each class of
    words keeps room for one unseen word.  Without training texts both treat
    every word as unseen.
    """
    groups = 1 + (docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0) // GROUP_BYTES
    dealt = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).cast("int").alias("mark"),
                        F.xxhash64(id_column, text_column).alias("deal"))
    chunks = pack(dealt.repartition(groups, "deal").sortWithinPartitions("deal"), F.col("mark"), "id", "text")
    kind = docs.schema[id_column].dataType.simpleString()
    size = chunks.agg(F.sum("n_bytes")).first()[0] or 0

    def facts(keys: np.ndarray, totals: np.ndarray) -> dict[int, tuple[int, int]]:
        group = (keys & _GROUP).astype(np.int64)
        tokens = np.bincount(group, weights=totals, minlength=GROUPS).astype(np.int64)
        types = np.bincount(group, weights=totals > 0, minlength=GROUPS).astype(np.int64)
        # No more than one byte in two begins a word, so this keeps every frequent one and few others.
        often = np.flatnonzero((totals >= max(1, FREQUENT * size / 40)) | (keys == END))
        return {g: (int(tokens[g]), int(types[g])) for g in range(GROUPS)} | {
            int(keys[i].view(np.int64)): (int(totals[i]), 1) for i in often}

    totals = count_everywhere(chunks, _trained, facts_of=facts)
    range_bits = (size // RANGE_BYTES).bit_length()
    vocabulary = learn_vocabulary(totals, range_bits)
    end = int(vocabulary.items(np.array([END]))[0])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, place, seen, total = shared.value, None, 0, 0
        shares, frequent = vocabulary.shares, len(vocabulary.keys)
        for batch in batches:
            for i, chunk in opened(batch):
                # The chunks of a group lie in one file, one after the other.
                if place != (place := batch["chunk"][i].as_py() >> 32):
                    model, draw = Model.start(vocabulary), np.random.default_rng(9)
                    choices, before_group = model.choices(vocabulary), total
                    own_seen = 0
                keys, text = tokens_of(chunk)
                items = vocabulary.items(keys)
                before, own = contexts(items, text, end), np.flatnonzero(chunk.marks[text] == 1)
                own = draw.permutation(own)
                model.train(before[own], items[own], shares, draw, RATE)
                seen, own_seen = seen + len(own), own_seen + len(own)
                if vocabulary.class_bits:
                    own = own[items[own] >= frequent]
                    inside = classes_of(vocabulary, keys[own])
                    for group, now in _by_choice(items[own] - frequent):
                        choices[group].learn(model.hidden(before[own[now]]), inside[now])
                total = before_group + model.pack() * own_seen
        if seen:
            yield pa.record_batch([pa.array([seen]), pa.array([total.tobytes()])], ["n", "model"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = 0, None
        for batch in batches:
            for n, model in zip(batch["n"].to_pylist(), batch["model"].to_pylist()):
                seen, total = seen + n, np.frombuffer(model) + (0 if total is None else total)
        if seen:
            yield pa.record_batch([pa.array([seen]), pa.array([total.tobytes()])], ["n", "model"])

    # Models have a fixed size; they are added up in two steps, so no task reads all of a large cluster's.
    parts = store(chunks.mapInArrow(train, "n long, model binary"), "models")
    some = max(1, int(parts.count() ** 0.5))
    merged = parts.repartition(some).mapInArrow(add, "n long, model binary").repartition(1).mapInArrow(add, "n long, model binary").first()
    model = docs.sparkSession.sparkContext.broadcast(
        Model.unpack(np.frombuffer(merged.model) / merged.n, len(vocabulary.shares)) if merged else Model.start(vocabulary))

    # A part holds whole classes, and about as many tokens as any other part.
    weights = np.cumsum(vocabulary.class_weights)
    first = np.unique(np.searchsorted(weights, np.arange(1 << range_bits) * (weights[-1] / (1 << range_bits)), "right"))
    starts = first.astype(np.uint64) << np.uint64(57 - vocabulary.class_bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        frequent, n_items = len(vocabulary.keys), len(vocabulary.shares)
        for batch in batches:
            for i, chunk in opened(batch):
                keys, text = tokens_of(chunk)
                items = vocabulary.items(keys)
                rare = np.flatnonzero(items >= frequent)
                words = by_group(keys[rare])
                order = np.argsort(words, kind="stable")
                words, rare = words[order], rare[order]
                before = contexts(items, text, end)[rare]
                pairs, texts = before[:, 0] * n_items + before[:, 1], text[rare] * 2 + (chunk.marks[text[rare]] == 1)
                cuts = np.searchsorted(words, starts)
                rows = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(words)])) if b > a]
                if rows:
                    yield pa.record_batch(
                        [pa.array([p for p, _, _ in rows], pa.int32()), pa.array([batch["chunk"][i].as_py()] * len(rows)), pa.array([int(b - a) for _, a, b in rows]),
                         *(pa.array([press_numbers(x[a:b]) for _, a, b in rows]) for x in (words, pairs, texts))],
                        ["part", "chunk", "n", "words", "pairs", "texts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = len(shared.value.shares)

        def work(group: pa.Table) -> Iterator[pa.RecordBatch]:
            sizes = group["n"].to_pylist()
            words, pairs, texts = (np.concatenate([free_numbers(x, n).astype(kind) for x, n in zip(group[c].to_pylist(), sizes)])
                                   for c, kind in (("words", np.uint64), ("pairs", np.int64), ("texts", np.int32)))
            logs = choose_words(model.value, words, np.stack((pairs // n_items, pairs % n_items), axis=1), texts % 2 == 1, shared.value.class_bits)
            ends = np.cumsum(sizes)
            for chunk, stop, n in zip(group["chunk"].to_pylist(), ends, sizes):
                named, at = np.unique(texts[stop - n:stop] // 2, return_inverse=True)
                sums = np.bincount(at, weights=logs[stop - n:stop]).astype(np.float32)
                yield pa.record_batch([pa.array([chunk]), pa.array([named], pa.list_(pa.int32())), pa.array([sums], pa.list_(pa.float32()))],
                                      ["chunk", "texts", "logs"])
        yield from sorted_groups(batches, ["part"], work)

    inner = store(chunks.mapInArrow(place, "part int, chunk long, n long, words binary, pairs binary, texts binary").repartition("part")
                  .sortWithinPartitions("part", "chunk").mapInArrow(choose, "chunk long, texts array<int>, logs array<float>"), "word_logs")
    inner = inner.groupBy("chunk").agg(F.flatten(F.collect_list("texts")).alias("texts"), F.flatten(F.collect_list("logs")).alias("logs"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        choices = model.value.choices(vocabulary)
        frequent = len(vocabulary.keys)
        for batch in batches:
            for i, chunk in opened(batch):
                keys, text = tokens_of(chunk)
                counts = totals_of(batch, i)[np.unique(keys, return_inverse=True)[1]]
                items = vocabulary.items(keys)
                before = contexts(items, text, end)
                logs = model.value.log_shares(before, items).astype(np.float64)
                if vocabulary.class_bits:
                    rare = np.flatnonzero(items >= frequent)
                    inside = classes_of(vocabulary, keys[rare])
                    for group, now in _by_choice(items[rare] - frequent):
                        logs[rare[now]] += choices[group].log_shares(model.value.hidden(before[rare[now]]), inside[now])
                base = np.log10(counts + 1) - np.log10(vocabulary.n_tokens + 1.0 * (vocabulary.n_types + 1))
                n = len(chunk.ends)
                scores = np.bincount(text, weights=logs, minlength=n)
                if batch["texts"][i].is_valid:
                    scores += np.bincount(np.asarray(batch["texts"][i].values), weights=np.asarray(batch["logs"][i].values), minlength=n)
                yield pa.record_batch(
                    [chunk.doc_ids, pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text, weights=counts > 0, minlength=n).astype(np.int64)),
                     pa.array(np.full(n, vocabulary.n_tokens)), pa.array(np.bincount(text, weights=base, minlength=n)),
                     pa.array(scores / np.log(10))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return with_totals(chunks, totals).join(inner, "chunk", "left").select("n_bytes", "doc_ids", "marks", "ends", "body", "parts", "texts", "logs").mapInArrow(
        score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_column)
