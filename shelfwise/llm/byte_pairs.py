"""Texts to the ids of a byte-pair vocabulary and back, with the tiktoken library.

A rank file holds one token a line: its bytes in base64 and its id.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import text_slices

#: How texts are split before merging: contractions, then letters, digits or other signs with the blank before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the pattern goes on from a letter or digit to a blank or line end.
SAFE = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-ɏΑ-ΡА-яぁ-ゖァ-ヺ一-龥가-힣])(?=[ \n,.、。，])")
#: Characters of a text that are encoded in one call, or more up to the next safe boundary.
PART = 100_000


@cache
def vocabulary(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, which all tasks of a Python worker share."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of ``size`` characters or more, cut only where the pattern always splits."""
    begin = 0
    while len(text) - begin > size and (cut := SAFE.search(text, begin + size)):
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def encode_texts(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every row of ``docs``.

    ``ranks`` is the path of a rank file that every executor can open.  Special
    tokens are ordinary text.  A null text counts as empty and has no ids;
    repeated and null doc_ids each give their own row.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = vocabulary(ranks, pattern).encode_ordinary
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            ids = [b"".join(np.array(of(piece), "<u4").tobytes() for piece in safe_parts(text or "")) for text in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, ids binary")


def decode_ids(rows: DataFrame, ranks: str) -> DataFrame:
    """``rows`` with decoded: the bytes that each row's ids stand for (null ids: null).

    Single tokens may end inside a character, so the result is binary; that of a
    whole text is its UTF-8.  A column of this name is replaced.
    """
    rows = rows.drop("decoded")
    schema = rows.withColumn("decoded", F.lit(b"")).schema

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = vocabulary(ranks).decode_bytes
        for part in text_slices(batches, "ids"):
            texts = [None if ids is None else of(np.frombuffer(ids, "<u4").tolist()) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], schema.names)

    return rows.mapInArrow(decode, schema)
