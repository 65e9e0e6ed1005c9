"""Remove passages that occur more than once in a corpus.

The reference is the corpus itself, so one set of automata for all of it would
have to meet every document.  Each chunk of documents gets its own reference
instead: every run of ``window`` words has a fingerprint, and a chunk that holds
a run which occurs elsewhere is sent the passage around it by the next chunk
that has it.  Suffix automata of these passages, in shards of fixed size, are
then matched against the chunk's documents word by word, and every word inside a
match of at least ``window`` words is removed.  A passage that fills the corpus
is sent once to each chunk, by a different chunk each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raritas.llm.chunks import Chunk, count_everywhere, opened, pack, totals_of, with_totals
from raritas.llm.suffix_automaton import SuffixAutomaton
from raritas.llm.words import run_codes, word_bounds, word_codes

#: Words of reference in one automaton, which takes some 300 bytes a word.
SHARD_WORDS = 100_000


def _runs(chunk: Chunk, window: int) -> tuple[np.ndarray, ...]:
    """Word bounds, where runs start, and their fingerprints."""
    starts, ends = word_bounds(chunk.raw)
    text = np.searchsorted(chunk.ends, starts)
    codes = run_codes(word_codes(chunk.raw, starts, ends), window)
    at = np.flatnonzero(text[:len(codes)] == text[window - 1:]) if len(codes) else np.empty(0, np.int64)
    return starts, ends, at, codes[at]


def _next_holder(first: np.ndarray, totals: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """1 + the chunk that each holder of a repeated run sends it to, in a ring; 0 for other runs."""
    to = np.roll(holders, -1)
    to[np.append(first[1:], len(holders)) - 1] = holders[first]
    return np.where(np.repeat(totals > 1, np.diff(first, append=len(holders))), to + 1, 0)


def _passages(chunk: Chunk, to: np.ndarray, window: int) -> dict[int, list[bytes]]:
    """The passages to send to each chunk; ``to`` has a receiver for each distinct run."""
    starts, ends, at, codes = _runs(chunk, window)
    receiver = np.zeros(len(starts) + 2, np.int64)
    receiver[at[np.unique(codes, return_index=True)[1]] + 1] = to
    edges = np.flatnonzero(receiver[1:] != receiver[:-1])
    found: dict[int, list[bytes]] = {}
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if receiver[a + 1]:
            passage = chunk.raw[starts[a]:ends[b + window - 2]]
            found.setdefault(int(receiver[a + 1]) - 1, []).append(b" ".join(passage.split()))
    return found


def _repeated(chunk: Chunk, first: np.ndarray, passages: list[bytes], window: int) -> np.ndarray:
    """Which words of a chunk lie in a match of ``window`` words or more with ``passages``."""
    change = np.zeros(first[-1] + 1, np.int64)
    numbers: dict[bytes, int] = {}
    reference: list[int] = []
    shards = [reference]
    for passage in passages:
        if len(reference) >= SHARD_WORDS:
            shards.append(reference := [])
        reference.extend([numbers.setdefault(w, len(numbers)) for w in passage.split(b" ")])
        reference.append(-1)  # no match crosses it: unknown words are -2
    if not numbers:
        return change[:-1] > 0
    words = [numbers.get(w, -2) for w in chunk.raw.split()]
    # Only stretches of known words can match; they end with their text.
    known = np.array(words) >= 0
    cuts = np.unique(np.concatenate((first, np.flatnonzero(known[1:] != known[:-1]) + 1)))
    stretches = [(a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()) if b - a >= window and known[a]]
    for shard in shards:
        automaton = SuffixAutomaton(shard)
        for a, b in stretches:
            last = np.array(automaton.long_matches(words[a:b], window), np.int64) + a
            change[last - (window - 1)] += 1
            change[last + 1] -= 1
    return np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_words, n_removed, spans, kept`` for each row of ``docs``.

    ``spans`` lists the removed word ranges (first word, number of words) and
    ``kept`` the other words joined by single spaces.  Words are judged unchanged
    and on the input, so all copies of a passage go.  Null and empty texts have no
    words; texts shorter than ``window`` words lose none; rows that repeat a text
    are repeats of each other, whatever their ids.
    """
    chunks = pack(docs, None, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    receivers = count_everywhere(chunks, lambda chunk: np.unique(_runs(chunk, window)[-1], return_counts=True), _next_holder)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in opened(batch):
                found = _passages(chunk, totals_of(batch, i), window)
                if found:
                    press = zstandard.ZstdCompressor(level=1).compress
                    yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array([press(b"\n".join(p)) for p in found.values()], pa.binary())],
                                          ["chunk", "passages"])

    packed = ["n_bytes", "doc_ids", "marks", "ends", "body"]
    sent = with_totals(chunks, receivers).where("parts is not null").select(*packed, "parts").mapInArrow(send, "chunk long, passages binary")
    references = sent.groupBy("chunk").agg(F.collect_list("passages").alias("reference"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in opened(batch):
                starts, ends = word_bounds(chunk.raw)
                text = np.searchsorted(chunk.ends, starts)
                first = np.searchsorted(text, np.arange(len(chunk.ends) + 1))
                passages = [p for part in batch["reference"][i].as_py() or [] for p in zstandard.ZstdDecompressor().decompress(part).split(b"\n")]
                gone = _repeated(chunk, first, passages, window)
                # A span ends with its text; one change of state opens or closes it.
                fresh = np.zeros(len(starts) + 1, bool)
                fresh[first] = True
                opens = np.flatnonzero(gone & (fresh[:-1] | ~np.concatenate(([False], gone[:-1]))))
                closes = np.flatnonzero(gone & (fresh[1:] | ~np.concatenate((gone[1:], [False])))) + 1 if len(gone) else opens
                owner = np.searchsorted(opens, first)
                kept, spans = [], []
                for a, b, begin, end in zip(first[:-1], first[1:], owner[:-1], owner[1:]):
                    parts, last = [], a
                    for o, c in zip(opens[begin:end].tolist(), closes[begin:end].tolist()):
                        if o > last:
                            parts += chunk.raw[starts[last]:ends[o - 1]].split()
                        last = c
                    if b > last:
                        parts += chunk.raw[starts[last]:ends[b - 1]].split()
                    kept.append(b" ".join(parts))
                    spans.append([{"first": int(o - a), "words": int(c - o)} for o, c in zip(opens[begin:end], closes[begin:end])])
                removed = np.concatenate(([0], np.cumsum(gone)))
                yield pa.record_batch([chunk.doc_ids, pa.array(np.diff(first)), pa.array(np.diff(removed[first])),
                                       pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))),
                                       pa.array([k.decode("utf-8", "replace") for k in kept], pa.string())],
                                      ["id", "n_words", "n_removed", "spans", "kept"])

    return chunks.join(references, "chunk", "left").select(*packed, "reference").mapInArrow(
        cut, f"id {kind}, n_words long, n_removed long, spans array<struct<first: long, words: long>>, kept string").withColumnRenamed("id", id_column)


def digest(column: str):
    """Lower-case hexadecimal SHA-256 of a text column."""
    return F.sha2(F.col(column), 256)
