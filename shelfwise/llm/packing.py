"""Harmonic packing of documents into sequences of a fixed number of tokens.

A document is cut into whole sequences and a rest; the rest is cut into pieces
of exactly 1/k of the capacity, the largest that fits first.  A sequence of
class k holds k such pieces, so each class fills its sequences by counting,
whatever the other classes and workers do.  The fewer than k pieces left over
in each class are joined and cut anew at the sequences' ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.encoding import text_slices, worker_encoder
from shelfwise.llm.store import stored


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, then ever smaller shares of one.

    >>> piece_lengths(2500, 1024)
    [1024, 1024, 341, 102, 9]
    """
    out = [capacity] * (n_tokens // capacity)
    rest = n_tokens % capacity
    while rest:
        out.append(capacity // (capacity // (rest + 1) + 1))
        rest -= out[-1]
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``capacity`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length,
    doc_tokens (with the end token), sequence_id, offset (place in the
    sequence, without gaps) and ids (little-endian unsigned 32-bit integers).
    Every token lies in exactly one piece.  A null or empty text is its end
    token alone; repeated and null ids are packed like any other row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    rests = [piece_lengths(n, capacity) for n in range(capacity)]
    n_rests = np.array([len(x) for x in rests])
    first_rest, rests = np.cumsum(n_rests) - n_rests, np.array([n for x in rests for n in x], np.int64)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = worker_encoder(tokenizer, "ids"), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches):
            raws = encoder.ids(batch.column("text"))
            totals = np.array([len(raw) // 4 + 1 for raw in raws], np.int64)
            whole, rest = totals // capacity, totals % capacity
            n_pieces = whole + n_rests[rest]
            row = np.repeat(np.arange(len(raws)), n_pieces)
            nth = np.arange(len(row)) - (np.cumsum(n_pieces) - n_pieces + whole)[row]  # among the pieces of the rest
            lengths = np.full(len(row), capacity, np.int64)
            lengths[nth >= 0] = rests[(first_rest[rest][row] + nth)[nth >= 0]]
            ends = np.cumsum(lengths)  # the pieces follow each other as the ids do
            starts = ends - lengths - (np.cumsum(totals) - totals)[row]
            edges = np.concatenate([[0], 4 * ends])
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(end.join([*raws, b""]))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(starts), pa.array(lengths), pa.array(totals[row]),
                 ids.cast(pa.binary()), pa.array(np.full(len(row), part, np.int32)), pa.array(places_by_length(lengths, seen))],
                ["doc_id", "start", "length", "doc_tokens", "ids", "part", "place"],
            )

    schema = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary, part int, place bigint"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, schema), "pieces")

    # Places within a class run on from part to part; there is a row for each part and class.
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written as a table, so that Spark knows its size when it chooses how to join it.
    before = stored(counts.select("length", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "places")
    base, n_sequences = [], 0
    for length, n in sorted(before.groupBy("length").agg(F.sum("n")).collect()):
        full = n // (capacity // length)
        base.append((length, n_sequences, full * (capacity // length)))
        n_sequences += full
    classes = docs.sparkSession.createDataFrame(base, "length bigint, first bigint, whole bigint")  # at most `capacity` rows
    each = F.lit(capacity) / F.col("length")
    placed = (
        pieces.join(before.drop("n"), ["length", "part"]).join(F.broadcast(classes), "length")
        .withColumn("place", F.col("place") + F.col("before"))
        .withColumn("each", F.floor(each))
    )
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    whole = placed.where("place < whole").select(
        "doc_id", "start", "length", "doc_tokens",
        (F.col("first") + F.floor(F.col("place") / F.col("each"))).alias("sequence_id"),
        ((F.col("place") % F.col("each")) * F.col("length")).alias("offset"), "ids",
    )

    def join_rest(left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["length", "place"], ascending=[False, True])
        room = sequence_lengths(int(left["length"].sum()), capacity)
        out, sequence, used = [], 0, 0
        for row in left.itertuples(index=False):
            at = 0
            while at < row.length:
                n = min(row.length - at, room[sequence] - used)
                out.append((row.doc_id, row.start + at, n, row.doc_tokens, n_sequences + sequence, used, row.ids[4 * at : 4 * (at + n)]))
                at, used = at + n, used + n
                if used == room[sequence]:
                    sequence, used = sequence + 1, 0
        return pd.DataFrame(out, columns=columns).astype({"doc_id": left["doc_id"].dtype})

    # Fewer than `capacity // length` pieces of each length: bounded whatever the input.
    rest = placed.where("place >= whole").groupBy().applyInPandas(join_rest, whole.select(columns).schema)
    return whole.select(columns).unionByName(rest)


def places_by_length(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The place of each piece among those of its length, after the ``seen`` ones, which then count these too.

    >>> places_by_length(np.array([3, 5, 3]), np.array([0, 0, 0, 7, 0, 0])).tolist()
    [7, 0, 8]
    """
    order = np.argsort(lengths, kind="stable")
    n = np.bincount(lengths, minlength=len(seen))
    places = np.empty(len(lengths), np.int64)
    places[order] = np.arange(len(lengths)) + (seen - np.cumsum(n) + n)[lengths[order]]
    seen += n
    return places


def sequence_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Whole sequences, then powers of two, which need no padding.

    >>> sequence_lengths(1100, 1024)
    [1024, 64, 8, 4]
    """
    rest = n_tokens % capacity
    return [capacity] * (n_tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
