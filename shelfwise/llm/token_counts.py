"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import text_slices, worker_encoder


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row of ``docs``.

    Texts are encoded in Arrow batches balanced by bytes; long ones are cut
    where the tokenizer never merges, and only lengths leave the task.  A null
    text counts as empty; repeated and null ids each give their own row.
    ``tokenizer`` is the path of a ``tokenizers`` or ``sentencepiece`` file
    that every executor can open.
    """

    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, "counts")
        for part in text_slices(batches):
            counts = pa.array(encoder.counts(part.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
