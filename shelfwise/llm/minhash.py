"""MinHash fingerprints of documents, and how alike neighbouring documents are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import text_slices
from shelfwise.llm.store import stored
from shelfwise.llm.words import Words, shingles

PERMUTATIONS = 120
SHINGLE_WORDS = 5
_RNG = np.random.default_rng(20_231)
_TIMES = _RNG.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RNG.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def signatures(texts: list[str]) -> np.ndarray:
    """A row of ``PERMUTATIONS`` bytes for each text, equal where the texts' shingles have the same minimum.

    Other minima have equal bytes once in 256 times.  Texts of fewer words than a
    shingle have one of all their words; a text without words has zeros.
    """
    words = Words(pa.array(texts, pa.large_string()))
    hashes, starts = shingles(words.hashes(), words.first, SHINGLE_WORDS)
    out = np.zeros((len(texts), PERMUTATIONS), np.uint8)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        x = (hashes >> np.uint64(32)).astype(np.uint32)
        y = np.empty_like(x)
        for k in range(PERMUTATIONS):
            np.multiply(x, _TIMES[k], out=y)
            np.add(y, _PLUS[k], out=y)
            out[full, k] = np.minimum.reduceat(y, starts[full]) & np.uint32(0xFF)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An estimate of the Jaccard similarity of the shingles: the share of equal values in each row, less those equal by chance."""
    return np.maximum(256 * (a == b).mean(axis=1) - 1, 0) / 255


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_COLUMNS = ["text_hash", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = "text_hash bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(texts: list[str], following: list[str], own: np.ndarray, after: np.ndarray) -> list[pa.Array]:
    """The columns of ``_COLUMNS`` for texts, the texts that follow them, and both signatures."""
    other = [edited(a, b) for a, b in zip(texts, following, strict=True)]
    new = signatures(other)
    hashes = np.array([xxhash.xxh64_intdigest(t.encode(), seed=42) for t in texts], np.uint64).view(np.int64)
    return [
        pa.array(hashes), pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in other], pa.string()),
        pa.array([r.tobytes().hex() for r in own], pa.string()), pa.array([r.tobytes().hex() for r in new], pa.string()),
        pa.array(likeness(own, new)), pa.array(likeness(own, after)),
    ]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text edited with the next document's beginning, and their likeness.

    Documents follow one another by doc_id, then text, and the first follows
    the last.  Columns: doc_id, text_hash (Spark's xxhash64), n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (0 to 1).  A null text counts
    as empty; rows with null ids come first.  Texts are sorted across the
    cluster once; only the rows at the partitions' edges meet afterwards.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, head = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for rows in text_slices([batch]):
                texts = rows.column("text").to_pylist()
                for a in range(0, len(texts), 300):
                    ids, here = rows.column("doc_id").slice(a, 300), texts[a : a + 300]
                    own = signatures(here)
                    if last:
                        ids, here, own = pa.concat_arrays([last[0], ids]), [last[1], *here], np.concatenate([last[2], own])
                    else:
                        head = here[0]
                    last = ids.slice(len(ids) - 1), here[-1], own[-1:]
                    n = len(here) - 1
                    if n:
                        yield pa.RecordBatch.from_arrays([ids.slice(0, n), *_compared(here[:-1], here[1:], own[:-1], own[1:]), pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())], names)
        if last:
            none = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
            yield pa.RecordBatch.from_arrays([last[0], *none, pa.array([part], pa.int32()), pa.array([head]), pa.array([last[1]])], names)

    def join_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column("tail").to_pylist(), batch.column("head").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_compared(texts, following, signatures(texts), signatures(following))], ["doc_id", *_COLUMNS])

    names = ["doc_id", *_COLUMNS, "part", "head", "tail"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    done = stored(rows.mapInArrow(compare, f"doc_id {kind}, {_SCHEMA}, part int, head string, tail string"), "minhash")
    edges = done.where("part is not null")  # one row for each partition
    parts = sorted(r["part"] for r in edges.select("part").collect())
    order = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next int")
    heads = edges.select(F.col("part").alias("next"), "head")
    joined = edges.select("doc_id", "part", "tail").join(order, "part").join(heads, "next").select("doc_id", "tail", "head")
    return done.where("part is null").select("doc_id", *_COLUMNS).unionByName(joined.mapInArrow(join_edges, f"doc_id {kind}, {_SCHEMA}"))
