"""Judge urls by allow and block entries kept in a trie.

An entry names a host and the beginning of a path.  The trie first follows host
labels from the last to the first, so that an entry also covers subdomains, and
then path segments.  Among all entries that fit a url the longest decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raritas.llm.tables import store

#: Entries of one trie, at most; longer lists are judged trie by trie.
ENTRIES = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Entry:
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def size(self) -> tuple[int, int]:
        """Longer entries win; of equally long ones that with the longer host."""
        return len(self.host) + len(self.path), len(self.host)


@dataclass
class Trie:
    """Numbered nodes with their steps, and the entries that end inside the next path segment."""

    steps: dict[tuple[int, str], int] = field(default_factory=dict)
    ends: dict[tuple[int, str], Entry] = field(default_factory=dict)
    #: Lengths of the segment beginnings that end at a node.
    lengths: dict[int, set[int]] = field(default_factory=dict)

    def _step(self, node: int, label: str) -> int:
        return self.steps.setdefault((node, label), len(self.steps) + 1)

    def add(self, entry: Entry) -> None:
        """Of entries for the same host and path, one that blocks stays."""
        node = 0
        for label in reversed(entry.host.split(".")) if entry.host else ():
            node = self._step(node, label)
        *whole, part = entry.path.split("/")
        node = self._step(node, "/")  # no host label holds a slash
        for segment in whole:
            node = self._step(node, segment)
        known = self.ends.get((node, part))
        if known is None or known.verdict != "block":
            self.ends[node, part] = entry
            self.lengths.setdefault(node, set()).add(len(part))

    def _fitting(self, host: str, path: str) -> Iterator[Entry]:
        node, segments = 0, path.split("/")
        for label in (None, *reversed(host.split("."))):
            # The first node holds entries for every host, the others those for their label and all below.
            if label is not None and (node := self.steps.get((node, label))) is None:
                return
            at = self.steps.get((node, "/"))
            for segment in segments:
                if at is None:
                    break
                for n in self.lengths.get(at, ()):
                    entry = self.ends.get((at, segment[:n]))
                    if entry and len(segment) >= n:
                        yield entry
                at = self.steps.get((at, segment))

    def longest(self, host: str, path: str) -> Entry | None:
        return max(self._fitting(host, path), key=lambda e: e.size, default=None)


def host_and_path(url: str) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, A-Z lower-cased, and the path up to ``?`` or ``#``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit("")) for group in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages: DataFrame, entries: Iterable[Entry], default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` for each row of ``pages``.

    ``rule`` is the deciding entry's host and path.  A url that no entry fits, one
    without ``://`` and a null url have a null ``rule`` and the ``default`` verdict.
    An entry with an empty host fits every host.  A port or user name is part of the
    host.  Repeated rows and null ids keep a row each; other columns are ignored.
    """
    entries = list(entries)
    kind = pages.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, host string, path string, rule string, verdict string, size int, host_size int"
    host, path = host_and_path(url_column)
    judged = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
                          F.lit(default).alias("verdict"), F.lit(-1).alias("size"), F.lit(-1).alias("host_size"))
    for begin in range(0, len(entries), ENTRIES):
        trie = Trie()
        for entry in entries[begin:begin + ENTRIES]:
            trie.add(entry)
        # Each trie has its own pass, so a task holds one of them.
        judged = _judge(store(judged, "judged_urls") if begin else judged, trie, schema)
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", "verdict")


def _judge(judged: DataFrame, trie: Trie, schema: str) -> DataFrame:
    shared = judged.sparkSession.sparkContext.broadcast(trie)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, path, *before in zip(*(batch.column(i).to_pylist() for i in range(1, 7))):
                entry, (_, verdict, *size) = shared.value.longest(host, path), before
                better = entry and (entry.size > tuple(size) or entry.size == tuple(size) and verdict != "block")
                rows.append([entry.host + entry.path, entry.verdict, *entry.size] if better else before)
            judged = [pa.array([r[i] for r in rows], batch.schema.field(i + 3).type) for i in range(4)]
            yield pa.record_batch([*batch.columns[:3], *judged], batch.schema.names)

    return judged.mapInArrow(work, schema)
