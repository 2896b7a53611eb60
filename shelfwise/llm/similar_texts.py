"""Groups of similar texts by MinHash bands and exact Jaccard similarity.

A fingerprint is cut into bands, and texts with an equal band are candidates.
Each text first meets one of them, the one with which most of its candidates
share a band too, as the origin of many copies does.  What proves similar
becomes one group.  In bands that still hold several groups, the texts outside
the largest meet all others in blocks, inside numpy, and a block gives back one
link for two groups instead of one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import linked_groups
from shelfwise.llm.encoding import text_slices
from shelfwise.llm.minhash import PERMUTATIONS, SHINGLE_WORDS, fingerprint_documents
from shelfwise.llm.store import stored
from shelfwise.llm.words import Words, shingles

#: Values of a band: two texts of similarity 0.8 share none of the 20 bands once in 430 times, of 0.85 once in 19,000.
BAND_VALUES = 6
#: Texts outside a band's largest group, and texts of the band, that meet in one task.
BLOCK = 512
#: Size of a bitmap of hashes: 16 MB, which tells apart some ten million of them.
FILTER_BITS = 1 << 27


def likely_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key``, a 64-bit hash, is in ``wanted``, and some others.

    A bitmap of fixed size drops most others where they are read, so a join with
    ``wanted`` that follows has less to shuffle.  It keeps more the fuller it is.
    """
    place = F.pmod(key, F.lit(FILTER_BITS))
    bits = wanted.groupBy(F.shiftright(place, 3).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(pmod({key}, {FILTER_BITS}) & 7 as int))")).alias("bits")).toPandas()
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    known[bits["at"]] = bits["bits"]

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(key).to_numpy() % FILTER_BITS
            yield batch.filter(pa.array(known[place >> 3] >> (place & 7) & 1 > 0))

    return rows.mapInArrow(keep, rows.schema)


def shingle_sets(texts: DataFrame) -> DataFrame:
    """text_hash and shingles: the distinct hashes of each text's word shingles, in order, as 32-bit integers."""

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"))
            hashes, starts = shingles(words.hashes(), words.first, SHINGLE_WORDS)
            sets = [np.unique((h >> np.uint64(32)).astype("<u4")).tobytes() for h in np.split(hashes, starts[1:-1])]
            yield pa.RecordBatch.from_arrays([part.column("text_hash"), pa.array(sets, pa.binary())], ["text_hash", "shingles"])

    return texts.select("text_hash", "text").mapInArrow(hash_texts, "text_hash bigint, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose shingle ``sets`` have a Jaccard similarity of ``least`` or more."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*([np.frombuffer(s, "<u4") for s in batch.column(c).to_pylist()] for c in ("set_a", "set_b")), strict=True)
            counts = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in both]
            near = [common >= least * (total - common) for common, total in counts]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    of = lambda name: sets.select(F.col("print").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a bigint, b bigint")


def linked_in_block(few: list[np.ndarray], few_groups: np.ndarray, many: list[np.ndarray], groups: np.ndarray, least: float) -> set[tuple[int, int]]:
    """The pairs of different groups with a text of ``few`` and one of ``many`` that are similar."""
    every, size, found = np.concatenate(many), np.array([len(s) for s in many]), set()
    known, place = np.unique(every, return_inverse=True)
    begin = np.cumsum(size) - size
    for own, group in zip(few, few_groups, strict=True):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        shared = np.zeros(len(known), np.int32)
        shared[at[known[at] == own]] = 1
        common = np.add.reduceat(shared[place], begin)
        near = (common >= least * (size + len(own) - common)) & (groups != group)
        found |= {(int(group), int(g)) for g in np.unique(groups[near])}
    return found


def _links_between_groups(places: DataFrame, sets: DataFrame, least: float, block: int) -> DataFrame:
    """The groups (a, b) that hold two similar texts with a band in common.

    ``places`` (band, print, group, main) has the texts of shared bands; ``main``
    is a group that most of the band's texts are likely to be in.
    """
    other = F.col("group") != F.col("main")
    bands = places.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.count_if(other).alias("n_other")).where("n_other > 0")
    rows = places.join(bands, "band")
    blocks = lambda n, width: F.ceil(F.col(n) / width).cast("int")
    draw = lambda n: F.pmod(F.xxhash64("print"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    n_i, n_j = blocks("n_other", block), blocks("n", 8 * block)
    few = rows.where(other).select("band", draw(n_i).alias("i"), each(n_j).alias("j"), "print", "group", F.lit(True).alias("few"))
    many = rows.select("band", each(n_i).alias("i"), draw(n_j).alias("j"), "print", "group", F.lit(False).alias("few"))

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        few, many = texts[texts["few"]], texts[~texts["few"]]
        if few.empty or many.empty:
            return pd.DataFrame(columns=["a", "b"])
        of = lambda t: [np.frombuffer(s, "<u4") for s in t["shingles"]]
        return pd.DataFrame(sorted(linked_in_block(of(few), few["group"].to_numpy(), of(many), many["group"].to_numpy(), least)), columns=["a", "b"])

    return few.unionByName(many).join(sets, "print").groupBy("band", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def similar_texts(docs: DataFrame, least: float = 0.8, block: int = BLOCK) -> DataFrame:
    """The columns of ``fingerprint_documents`` and group_id, for every row of ``docs``.

    Texts are in one group if steps of Jaccard similarity ``least`` (0.8 or
    more) lead from one to the other, over shingles of five words; group_id is
    the smallest doc_id of the group.  Texts with equal fingerprints count as
    equal, among them those that are null or have no word.  Rows with a null or
    repeated doc_id each give a row; a group of null ids alone has a null
    group_id.
    """
    marks = fingerprint_documents(docs).withColumn("print", F.xxhash64("fingerprint"))
    digits = 2 * BAND_VALUES
    bands = [F.xxhash64(F.lit(i), F.substring("fingerprint", 1 + digits * i, digits)) for i in range(PERMUTATIONS // BAND_VALUES)]
    bands = marks.select("print", F.explode(F.array(*bands)).alias("band"))
    several = stored(bands.groupBy("band").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a != b").select("band"), "bands")
    shared = stored(likely_in(bands, "band", several).join(several, "band").distinct(), "shared_bands")
    meeting = stored(marks.join(shared.select("print").distinct(), "print", "left_semi").groupBy("print").agg(F.min("text_hash").alias("text_hash")), "meeting")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sets = shingle_sets(likely_in(texts, "text_hash", meeting)).join(meeting, "text_hash").select("print", "shingles")
    sets = stored(sets.dropDuplicates(["print"]), "shingles")

    sizes = shared.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    known = shared.join(sizes, "band").groupBy("print").agg(F.sum("n").alias("known"))
    hubs = shared.join(known, "print").groupBy("band").agg(F.max_by("print", F.struct("known", "print")).alias("hub"))
    places = stored(shared.join(hubs, "band"), "places")
    met = places.where("print != hub").groupBy("print", "hub").agg(F.count(F.lit(1)).alias("n"))
    pairs = met.groupBy(F.col("print").alias("a")).agg(F.max_by("hub", F.struct("n", "hub")).alias("b"))
    links = stored(similar_pairs(pairs, sets, least), "similar")

    groups = linked_groups(links)
    of = lambda name, group: groups.select(F.col("member").alias(name), F.col("least").alias(group))
    grouped = places.join(of("print", "group"), "print", "left").join(of("hub", "main"), "hub", "left")
    grouped = grouped.select("band", "print", F.coalesce("group", "print").alias("group"), F.coalesce("main", "hub").alias("main"))
    more = _links_between_groups(grouped, sets, least, block).distinct()
    groups = linked_groups(stored(links.unionByName(more), "similar"))

    # Names are only needed for texts with copies or links; any other is a group of its own.
    first = marks.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    linked = groups.select(F.col("member").alias("print"), "least")
    linked = linked.unionByName(linked.select(F.col("least").alias("print"), "least").distinct())
    several = first.join(linked, "print", "left").where("n > 1 or least is not null").withColumn("least", F.coalesce("least", "print"))
    several = stored(several.select("print", "least", "first"), "groups")
    names = several.join(several.groupBy("least").agg(F.min("first").alias("name")), "least").select("print", "name")
    named = marks.join(stored(names, "names"), "print", "left").withColumn("group_id", F.coalesce("name", "doc_id"))
    return named.drop("print", "text_hash", "name")
