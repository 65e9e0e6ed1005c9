"""Count the tokens of every text without merging what is one token anyway."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raritas.llm.pieces import Pieces, whole_tokens


def count_tokens(docs: DataFrame, tokenizer_spec: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``tokenizer_spec`` is the content of a byte-level BPE tokenizer's JSON
    file.  Vocabulary strings that encode alone as one token are proved once;
    pre-tokens that match one count directly and only the rest are merged.
    Counts equal the tokenizer's own without added begin or end tokens.  Null
    and empty texts have 0 bytes and tokens; repeated rows and null ids keep a
    row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_spec, whole_tokens(tokenizer_spec)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(*shared.value, len)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   pa.array([sum(pieces.values(t)) for t in texts], pa.int64())],
                                  ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    counted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
