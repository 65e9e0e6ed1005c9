"""Tell a text's language by how briefly each language's model encodes it.

For each language a context tree holds how often each byte follows the last
one, two or three bytes (``ORDER``).  Prediction by partial matching gives a byte
the share it has after the longest context seen; after that context's escape
probability it falls back to the next shorter one.  Statistics are frozen, so
every text has one exact code length per language, and the shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raritas.llm.tables import store

#: Longest context, in bytes.
ORDER = 3
#: Times a language must show a run of bytes for its tree to keep it; fewer are mostly misprints.
LEAST = 3
BLOCK = 2 << 20


def runs_of(raw: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """Each byte with the three before it, as a 32-bit number; text starts are padded with line ends."""
    before = np.full(len(raw) + ORDER, 10, np.uint32)
    before[ORDER:] = raw
    return before[:-3] << 24 | before[1:-2] << 16 | before[2:-1] << 8 | before[3:]


def _prepared(text: str | None) -> bytes:
    """A text after the three bytes that are context for its first ones, and count for nothing themselves."""
    return b"\n\n\n" + (text or "").lower().encode("utf-8", "replace")


def _lead(texts: list[bytes]) -> np.ndarray:
    """Places of those three bytes in the joined texts."""
    first = np.cumsum([0] + [len(raw) for raw in texts[:-1]])
    return (first[:, None] + np.arange(ORDER)).ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(lang, []).append(_prepared(text))
        for lang, texts in held.items():
            runs, counts = np.unique(np.delete(runs_of(np.frombuffer(b"".join(texts), np.uint8)), _lead(texts)), return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(counts)],
                                  ["lang", "run", "n"])


class Trees:
    """Code lengths, in bits, of bytes after their contexts, for each language."""

    def __init__(self, nodes: pd.DataFrame):
        self.langs = sorted(nodes["lang"].unique())
        self.levels = []
        for lang in self.langs:
            own = nodes[nodes["lang"] == lang]
            levels = []
            for depth in range(ORDER + 1):
                level = own[own["depth"] == depth].sort_values("run")
                runs, n = level["run"].to_numpy(np.int64), level["n"].to_numpy(np.float64)
                contexts, first, kinds = np.unique(runs >> 8, return_index=True, return_counts=True)
                total = np.add.reduceat(n, first) + kinds
                levels.append((runs, -np.log2(n / np.repeat(total, kinds)), contexts, -np.log2(kinds / total)))
            self.levels.append(levels)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """One column per language."""
        out = np.zeros((len(runs), len(self.langs)), np.float32)
        for column, levels in enumerate(self.levels):
            left = np.arange(len(runs))
            for depth in range(ORDER, -1, -1):
                seen, cost, contexts, escape = levels[depth]
                keys = runs[left].astype(np.int64) & (1 << 8 * (depth + 1)) - 1
                at = np.minimum(np.searchsorted(seen, keys), len(seen) - 1)
                hit = seen[at] == keys
                out[left[hit], column] += cost[at[hit]]
                left, keys = left[~hit], keys[~hit]
                at = np.minimum(np.searchsorted(contexts, keys >> 8), len(contexts) - 1)
                known = contexts[at] == keys >> 8
                out[left[known], column] += escape[at[known]]
            out[left, column] += 8
        return out


def learn_languages(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> Trees:
    """Context trees of each non-null language, from all its texts."""
    counted = labelled.where(F.col(lang_column).isNotNull()).select(lang_column, text_column).mapInArrow(_count, "lang string, run long, n long")
    whole = counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))
    depths = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.col("run").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("run")) for d in range(ORDER + 1)]))
    nodes = store(whole.select("lang", "n", depths.alias("node")).groupBy("lang", "node.depth", "node.run").agg(F.sum("n").alias("n")), "contexts")
    return Trees(nodes.where((F.col("n") >= LEAST) | (F.col("depth") == 0)).toPandas())


def predict_language(docs: DataFrame, trees: Trees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for each row of ``docs``.

    ``score`` is the winner's probability if every language were as likely before,
    with code lengths taken per 20 bytes, so that it stays comparable across text
    lengths.  A null text, one without a letter, or no learned language gives
    ``und`` with score 0.  Equal code lengths go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kind = docs.schema[id_column].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            lengths = np.zeros((len(texts), max(1, len(trees.langs))))
            sizes = np.zeros(len(texts))
            held: list[tuple[int, bytes]] = []

            def weigh() -> None:
                runs = runs_of(np.frombuffer(b"".join(raw for _, raw in held), np.uint8))
                kinds = np.unique(runs)
                costs = trees.bits(kinds)
                at, lead = np.searchsorted(kinds, runs), _lead([raw for _, raw in held])
                owners = [i for i, _ in held]
                for column in range(costs.shape[1]):
                    own = costs[:, column][at].astype(np.float64)
                    own[lead] = 0
                    np.add.at(lengths[:, column], owners, np.add.reduceat(own, lead[::ORDER]))

            size = 0
            for i, text in enumerate(texts):
                if not text or not trees.langs or not any(map(str.isalpha, text)):
                    continue
                raw = _prepared(text)
                sizes[i] = len(raw) - ORDER
                # A very long text is weighed in blocks, each after the last three bytes of the one before.
                for begin in range(0, len(raw) - ORDER, BLOCK):
                    held.append((i, raw[begin:begin + BLOCK + ORDER]))
                    size += len(held[-1][1])
                    if size >= BLOCK:
                        weigh()
                        held, size = [], 0
            if held:
                weigh()
            best = lengths.argmin(axis=1)
            share = 1 / np.exp2((lengths.min(axis=1)[:, None] - lengths) * (20 / np.maximum(sizes, 1)[:, None])).sum(axis=1)
            known = sizes > 0
            yield pa.record_batch([batch.column(0), pa.array([trees.langs[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                                   pa.array(np.where(known, share, 0.0))], ["id", "lang_pred", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
