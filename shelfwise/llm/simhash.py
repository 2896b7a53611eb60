"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints that differ in few bits agree in most of their bytes.  They meet
in groups that share all bytes but as many as bits may differ, so a group's
members vary in few bits and their number is bounded.  In a group, bit i of 64
fingerprints makes one word; counters of that layout add up 64 distances at a
time, and a word is given up once all its distances are too large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import group_names, linked_groups
from shelfwise.llm.store import stored

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)
#: Fingerprints that are compared in one go, if no group is larger.
GATHER = 200_000
#: Fingerprints against words of 64 others, at a time.
PAIRS = 1_000_000


def fingerprints(texts: list[bytes], words: int) -> np.ndarray:
    """The SimHash of each UTF-8 text over its shingles of ``words`` words."""
    counts, hashes = [], []
    for text in texts:
        w = text.lower().split()  # of bytes: ASCII letters, ASCII white space
        runs = map(b" ".join, zip(*(w[i:] for i in range(words)), strict=False)) if len(w) >= words else [b" ".join(w)] if w else []
        raw = b"".join(map(xxhash.xxh64_digest, runs, repeat(42)))
        counts.append(len(raw) // 8)
        hashes.append(raw)
    h, counts = np.frombuffer(b"".join(hashes), ">u8").astype("<u8"), np.array(counts)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # Eight counters share a word, so up to 255 hashes are added before the counters are read.
    n = counts[full]
    groups = -(-n // 255)
    of = np.repeat(np.arange(len(full)), groups)
    begin = (np.cumsum(n) - n)[of] + 255 * (np.arange(len(of)) - (np.cumsum(groups) - groups)[of])
    for bit in range(8):
        lanes = np.add.reduceat(h >> np.uint64(bit) & np.uint64(0x0101010101010101), begin)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), np.cumsum(groups) - groups)
        for byte in range(8):
            out[full] |= (2 * sums[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def close_pairs(group: np.ndarray, values: np.ndarray, bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of one group whose ``bits``-bit values differ in at most ``most`` bits.

    ``group`` is sorted.  Each group starts a new word of 64 places.
    """
    n = len(group)
    new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.append(new, n))
    of = np.repeat(np.arange(len(new)), size)
    n_words = -(-size // 64)
    word0 = np.cumsum(n_words) - n_words
    place = np.arange(n) - new[of]
    word, lane = word0[of] + place // 64, (place % 64).astype(np.uint64)
    heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    planes = [np.bitwise_or.reduceat((values >> np.uint64(b) & _ONE) << lane, heads) for b in range(bits)]
    used = np.bitwise_or.reduceat(_ONE << lane, heads)
    later = n_words[of] - place // 64  # words from a place's own to its group's last
    found_i, found_j = [], []
    ends = np.cumsum(later)
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + PAIRS)))
        i = np.repeat(np.arange(a, b), later[a:b])
        step = np.arange(len(i)) - np.repeat(ends[a:b] - later[a:b] - (ends[a] - later[a]), later[a:b])
        w = word[i] + step
        over = ~used[w] | np.where(step == 0, ~(_ALL << lane[i] << _ONE), np.uint64(0))
        count = [np.zeros(len(i), np.uint64) for _ in range(most.bit_length())]
        for bit in range(bits):
            carry = planes[bit][w] ^ (np.uint64(0) - (values[i] >> np.uint64(bit) & _ONE))
            for k, c in enumerate(count):
                count[k], carry = c ^ carry, c & carry
            over |= carry
            if bit % 4 == 3:
                over |= _above(count, most)
                alive = over != _ALL
                if not alive.all():
                    i, w, over, count = i[alive], w[alive], over[alive], [c[alive] for c in count]
        over |= _above(count, most)
        near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, at = np.nonzero(near)
        found_i.append(i[row])
        found_j.append(heads[w[row]] + at)
        a = b
    return np.concatenate(found_i), np.concatenate(found_j)


def _above(count: list[np.ndarray], most: int) -> np.ndarray:
    """Where the counters, lowest bit first, are above ``most``."""
    above, equal = np.uint64(0), _ALL
    for k in reversed(range(len(count))):
        if most >> k & 1:
            equal = equal & count[k]
        else:
            above, equal = above | equal & count[k], equal & ~count[k]
    return above | np.zeros_like(count[0]) if count else np.uint64(0)


def least_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For 0..n-1, the smallest number that links i-j lead to."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[i], least[j])
        if (low == least[i]).all() and (low == least[j]).all():
            return least
        np.minimum.at(least, least[i], low)
        np.minimum.at(least, least[j], low)
        while (least[least] != least).any():
            least = least[least]


def fingerprint_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints of ``prints`` within ``most`` bits, directly or by way of others.

    Each group gives a link for a member at most, not one for each pair.
    """
    free = list(combinations(range(8), most))
    keeps = [sum(0xFF << 8 * b for b in range(8) if b not in f) for f in free]
    signed = [k - (1 << 64) if k >> 63 else k for k in keeps]
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(k)).alias("key")) for t, k in enumerate(signed)])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= GATHER:
                rows = pa.Table.from_batches(held).combine_chunks()
                t, key = rows["t"].to_numpy(), rows["key"].to_numpy()
                whole = int(np.flatnonzero((t != t[-1]) | (key != key[-1]))[-1:].sum() + 1) if (t[0], key[0]) != (t[-1], key[-1]) else 0
                if whole:
                    yield links_of(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                n = len(rows) - whole
        if n:
            yield links_of(pa.Table.from_batches(held))

    def links_of(rows: pa.Table) -> pa.RecordBatch:
        t, key, value = (rows[c].to_numpy() for c in ("t", "key", "print"))
        new = np.concatenate([[True], (t[1:] != t[:-1]) | (key[1:] != key[:-1]), [True]])
        more = ~(new[1:] & new[:-1])  # others are alone in their group
        group, t, value = np.cumsum(new[:-1])[more], t[more], value[more].view(np.uint64)
        if not len(group):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["a", "b"])
        varied = np.zeros(len(value), np.uint64)  # the bytes that may differ
        for k in range(most):
            byte = np.array([f[k] for f in free])[t].astype(np.uint64)
            varied |= (value >> (byte * np.uint64(8)) & np.uint64(0xFF)) << np.uint64(8 * k)
        least = least_linked(len(value), *close_pairs(group, varied, 8 * most, most))
        own = least != np.arange(len(value))
        return pa.RecordBatch.from_arrays([pa.array(value[own].view(np.int64)), pa.array(value[least[own]].view(np.int64))], ["a", "b"])

    rows = prints.select("print", F.explode(keys).alias("k")).select(F.col("k.t").alias("t"), F.col("k.key").alias("key"), "print")
    return rows.repartition("t", "key").sortWithinPartitions("t", "key", "print").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 3, most: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row of ``docs``.

    Texts are in one component if steps of at most ``most`` differing bits
    lead from one to the other; component_id is its smallest doc_id.  A text
    without words, or null, has fingerprint zero and is linked like any other.
    Rows with a null or repeated doc_id each give a row; a component of null
    ids alone has a null component_id.  ``most`` is from 1 to 4.
    """

    def prints_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fingerprints(texts, words).view(np.int64))], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(docs.select("doc_id", "text").mapInArrow(prints_of, f"doc_id {kind}, print bigint"), "fingerprints")
    groups = linked_groups(fingerprint_links(prints.select("print").distinct(), most))
    component = group_names(prints, groups)
    return prints.join(component, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 3, most: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their near-duplicate group, one for each group.

    Rows with one doc_id are told apart by a hash of their texts; a column
    named _row is lost.
    """
    docs = docs.drop("_row").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(docs.select(F.struct("doc_id", "_row").alias("doc_id"), "text"), words, most)
    first = groups.where("doc_id = component_id").select("doc_id._row")
    return docs.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
