"""Token ids in raw binary shards, with keyed access through a minimal perfect hash.

A shard is two files.  ``<name>.ids`` holds nothing but the ids of its
documents, end to end, in the order of their keys.  ``<name>.idx`` holds a
line of JSON and then arrays: where each document begins, and an index that
takes a key to its document in constant time.  The index stores a fingerprint
of each key instead of the key, so an absent key is found out with a chance of
error of 2**-32.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import TextEncoder, text_slices, worker_encoder
from shelfwise.sources.workspace import new_run_dir

SHARD_SCHEMA = "name string, last_key bigint, n_tokens bigint"
#: Slots for each key that a level of the hash function still has to place.
ROOM = 1.6
#: Ids that are read at once.
READ_IDS = 4_000_000


def mixed(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of 64-bit keys; different keys have different hashes."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash of distinct integer keys to 0..n-1, with fingerprints.

    Level after level, each key that falls alone on a bit of the level's table
    takes it, and the others go on.  A key's number is the count of bits before
    its own.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.bits, self.ranks = arrays["bits"], arrays["ranks"]
        self.levels, self.prints, self.values = arrays["levels"], arrays["prints"], arrays["values"]

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        words, levels, left = [np.zeros(0, np.uint64)], [], keys
        while len(left):
            n_words = int(len(left) * ROOM) // 64 + 1
            at = mixed(left, len(levels)) % np.uint64(64 * n_words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * n_words) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(n_words)
            left = left[~alone[at.astype(np.int64)]]
        bits = np.concatenate(words)
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        index = cls({"bits": bits, "ranks": ranks, "levels": np.array(levels, np.int64), "prints": np.zeros(len(keys), np.uint32), "values": np.zeros(len(keys), np.int64)})
        numbers = index.numbers(keys)
        index.prints[numbers] = mixed(keys, 99) >> np.uint64(32)
        index.values[numbers] = values
        return index

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that isn't in the index."""
        out, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, n_words in enumerate(self.levels.tolist()):
            at = mixed(keys[left], level) % np.uint64(64 * n_words)
            word, bit = first + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            found = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.ranks[word] + below)[found]
            left, first = left[~found], first + n_words
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where the index doesn't have it."""
        number = self.numbers(keys)
        if not len(self.prints):
            return number
        known = (number >= 0) & (self.prints[number] == mixed(keys, 99) >> np.uint64(32))
        return np.where(known, self.values[number], -1)


def files_of(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder that driver and executors share, and its path there."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return pafs.FileSystem.from_uri(folder)


class Shard:
    """A shard's documents; ``find`` takes keys to document numbers, ``ids`` reads them."""

    def __init__(self, files: pafs.FileSystem, path: str):
        raw = files.open_input_file(f"{path}.idx").read()
        end = raw.index(b"\n") + 1
        header, arrays = json.loads(raw[:end]), {}
        for name, kind, n in header["arrays"]:
            arrays[name] = np.frombuffer(raw, kind, n, end)
            end += arrays[name].nbytes
        self.no_key, self.kind, self.starts = header["no_key"], np.dtype(header["ids"]), arrays.pop("starts")
        self.index, self.payload = KeyIndex(arrays), files.open_input_file(f"{path}.ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, -1 where there is none."""
        return self.index.find(keys)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` to ``last - 1``, end to end, as unsigned 32-bit integers."""
        a, b = int(self.starts[first]), int(self.starts[last])
        raw = self.payload.read_at((b - a) * self.kind.itemsize, a * self.kind.itemsize)
        return np.frombuffer(raw, self.kind).astype("<u4")


def write_shard(files: pafs.FileSystem, path: str, encoder: TextEncoder, batches: Iterable[pa.RecordBatch], end_id: int, kind: str) -> tuple | None:
    """Write a shard from batches of doc_id and text in key order; its row of the list of shards."""
    keys, sizes, no_key = [], [], 0
    end = np.array([end_id], "<u4").tobytes()
    with files.open_output_stream(f"{path}.ids") as payload:
        for part in text_slices(batches):
            ids = [raw + end for raw in encoder.ids(part.column("text"))]
            payload.write(np.frombuffer(b"".join(ids), "<u4").astype(kind).tobytes())
            sizes += [len(raw) // 4 for raw in ids]
            no_key += part.column("doc_id").null_count
            keys.append(part.column("doc_id").drop_null().to_numpy(zero_copy_only=False))
    if not sizes:
        return None
    keys = np.concatenate(keys).astype(np.int64)
    own, first = np.unique(keys, return_index=True)
    arrays = {"starts": np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])} | KeyIndex.build(own, first + no_key).arrays
    with files.open_output_stream(f"{path}.idx") as index:
        header = {"ids": kind, "no_key": no_key, "arrays": [(k, v.dtype.str, len(v)) for k, v in arrays.items()]}
        index.write(json.dumps(header).encode() + b"\n" + b"".join(v.tobytes() for v in arrays.values()))
    return int(own[-1]) if len(own) else None, int(arrays["starts"][-1])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, wide: bool = False) -> tuple[str, list[tuple]]:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of integer doc_id.

    Returns the folder and the list of its shards in order: name, last key and
    start (the tokens of all shards before it).
    Ids take two bytes, or four if ``wide``.  A null text counts as empty.
    Rows without an id come first and have no key; of rows that share one, the
    key leads to the first.  ``folder`` must be new and shared by all
    executors, by default one under ``spark.checkpoint.dir``.  A task that runs
    again writes files of its own; only those of the attempt that Spark
    accepted are in the list.
    """
    folder = folder or new_run_dir(docs.sparkSession, "token_files")
    files, root = files_of(folder)
    files.create_dir(root)

    def shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = files_of(folder)
        name = uuid.uuid4().hex
        row = write_shard(files, f"{root}/{name}", worker_encoder(tokenizer, "ids"), batches, end_id, "<u4" if wide else "<u2")
        if row:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((name, *row), (pa.string(), pa.int64(), pa.int64()), strict=True)], ["name", "last_key", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    shards = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(shard, SHARD_SCHEMA).collect()  # a row from each partition
    out, start = [], 0
    for r in sorted(shards, key=lambda r: (r["last_key"] is not None, r["last_key"])):
        out.append((r["name"], r["last_key"], start))
        start += r["n_tokens"]
    return folder, out


def read_token_files(keys: DataFrame, folder: str, shards: list[tuple]) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers) of each key.

    ``keys`` has an integer column doc_id; ``folder`` and ``shards`` are what
    ``write_token_files`` returned.  A key that the files don't have gives
    nulls.  If a key is asked for again, its next document is read, so the ids
    of a table give back the table.
    """
    names, starts = [s[0] for s in shards], [s[2] for s in shards]
    last = np.array([s[1] for s in shards if s[1] is not None], np.int64)
    unkeyed = len(shards) - len(last)  # a shard of rows without an id stands first

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = files_of(folder)
        now, shard, seen = -1, None, ("", 0)  # no key is a text
        for batch in batches:
            column = batch.column("doc_id")
            ids = column.to_pylist()
            at = np.where(column.is_null().to_numpy(zero_copy_only=False), 0, unkeyed + np.searchsorted(last, column.fill_null(0).to_numpy()))
            for a, b in _runs(at, np.zeros(len(at), np.int64), 1):
                if at[a] >= len(shards):
                    yield _found(ids[a:b], [None] * (b - a), [None] * (b - a), [None] * (b - a))
                    continue
                if at[a] != now:
                    now, shard = at[a], Shard(files, f"{root}/{names[at[a]]}")
                rows = shard.find(column.slice(a, b - a).fill_null(0).to_numpy())
                for i in range(a, b):
                    seen = (ids[i], seen[1] + 1 if seen[0] == ids[i] else 0)
                    if ids[i] is None:
                        rows[i - a] = seen[1] if seen[1] < shard.no_key else -1
                    elif rows[i - a] >= 0:
                        rows[i - a] += seen[1]
                sizes = np.where(rows < 0, 0, shard.starts[rows + 1] - shard.starts[rows])
                for c, d in _runs(rows - np.arange(len(rows)), np.cumsum(sizes), READ_IDS):
                    if rows[c] < 0:
                        yield _found(ids[a + c : a + d], [None] * (d - c), [None] * (d - c), [None] * (d - c))
                        continue
                    raw, edges = shard.ids(rows[c], rows[d - 1] + 1).tobytes(), shard.starts[rows[c] : rows[d - 1] + 2]
                    cuts = (4 * (edges - edges[0])).tolist()
                    yield _found(ids[a + c : a + d], (starts[now] + edges[:-1]).tolist(), np.diff(edges).tolist(), [raw[x:y] for x, y in zip(cuts[:-1], cuts[1:], strict=True)])

    asked = keys.select(F.col("doc_id").cast("bigint").alias("doc_id")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return asked.mapInArrow(look_up, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _runs(same: np.ndarray, total: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges over which ``same`` keeps its value and ``total`` grows by about ``most`` at most."""
    new = (np.diff(same) != 0) | (np.diff(total // most) != 0)
    edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(same)]
    return [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]


def _found(*columns: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "start", "n_tokens", "ids"])
