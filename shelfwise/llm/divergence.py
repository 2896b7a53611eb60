"""How the word use of each source differs from the other sources of its language.

The counts of a language's terms by source form a matrix that is mostly zeros.
It is cut into blocks of terms and sources, and each block is held as a k²-tree
with k = 2: a quadrant without a count is one empty node.  Two sources are
compared by walking both rows down the tree together.  Where both are empty, all
terms have the same two expected frequencies, so one product prices the whole
quadrant; only terms that either source uses are visited one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.encoding import text_slices
from shelfwise.llm.store import stored
from shelfwise.llm.words import NOT_LETTERS, Words

#: Terms and sources in a block of the matrix, give or take what a hash deals to it.
BLOCK_TERMS, BLOCK_SOURCES = 1024, 32
#: Frequencies are whole numbers: shares of a thousand million.
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n_docs and n (occurrences) of every term of every source."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), NOT_LETTERS)
            terms = words.terms()
            langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            n_terms, n_sources = max(len(terms.dictionary), 1), len(sources.dictionary)
            text = np.repeat(np.arange(len(part)), np.diff(words.first))
            each, n = np.unique(text * n_terms + terms.indices.to_numpy(), return_counts=True)  # a text and a term
            group = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
            found, row = np.unique(group[each // n_terms] * n_terms + each % n_terms, return_inverse=True)
            of = found // n_terms
            columns = [langs.dictionary.take(pa.array(of // n_sources)), sources.dictionary.take(pa.array(of % n_sources)), terms.dictionary.take(pa.array(found % n_terms)).cast(pa.string())]
            counts = [np.bincount(row, minlength=len(found)), np.bincount(row, n, len(found)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts)], ["lang", "source", "term", "n_docs", "n"])

    found = docs.where("text is not null").select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n_docs bigint, n bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of frequencies over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def quadtree(used: np.ndarray, height: int) -> list[np.ndarray]:
    """For each level, from single cells to the root, whether a quadrant has any cell in use.

    Quadrants beyond the matrix are empty and not held.
    """
    levels = [used]
    for _ in range(height):
        rows, columns = (-(-n // 2) for n in used.shape)
        even = np.zeros((2 * rows, 2 * columns), bool)
        even[: used.shape[0], : used.shape[1]] = used
        used = even.reshape(rows, 2, columns, 2).any(axis=(1, 3))
        levels.append(used)
    return levels


def joint_gaps(a: np.ndarray, zero_a: np.ndarray, b: np.ndarray, zero_b: np.ndarray, n_terms: int) -> np.ndarray:
    """The sum of ``gap`` over ``n_terms`` terms for each row of ``a`` with each row of ``b``.

    Cells of 0 are terms that the row's source doesn't use; their frequency is
    the row's value in ``zero_a`` or ``zero_b``.  Terms beyond the columns are
    used by none.
    """
    columns = a.shape[1]
    height = int(max(len(a), len(b), columns) - 1).bit_length()
    tree_a, tree_b = quadtree(a > 0, height), quadtree(b > 0, height)
    empty = np.full((1, 1), n_terms - columns)  # terms that both quadrants' rows lack
    i = j = t = np.zeros(1, np.int64)
    child = np.arange(8)
    for level in reversed(range(height + 1)):
        if level < height:
            i, j, t = (np.add.outer(2 * x, child >> s & 1).ravel() for x, s in ((i, 2), (j, 1), (t, 0)))
            held = (i < len(tree_a[level])) & (j < len(tree_b[level])) & (t < tree_a[level].shape[1])
            i, j, t = i[held], j[held], t[held]
            empty = empty.repeat(2, 0).repeat(2, 1)[: len(tree_a[level]), : len(tree_b[level])]
        full = tree_a[level][i, t] | tree_b[level][j, t]
        width = np.minimum((t + 1) << level, columns) - (t << level)
        np.add.at(empty, (i[~full], j[~full]), width[~full])
        i, j, t = i[full], j[full], t[full]
    out = empty * gap(zero_a[:, None], zero_b)
    np.add.at(out, (i, j), gap(np.where(a[i, t] > 0, a[i, t], zero_a[i]), np.where(b[j, t] > 0, b[j, t], zero_b[j])))
    return out


def _block_gaps(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """The gaps of every two sources of a block, from its cells and a row without a term for each source."""
    lang, _, i, j = key
    heads = cells[cells["term"].isna()]
    cells = cells[cells["term"].notna()]
    column, terms = pd.factorize(cells["term"])
    sides = []
    for side in (i, j):
        head = heads[heads["side"] == side]
        here = (cells["side"] == side).to_numpy()
        matrix = np.zeros((len(head), max(len(terms), 1)), np.int64)
        matrix[pd.Index(head["source"]).get_indexer(cells["source"][here]), column[here]] = cells["p"][here]
        sides.append((head["source"].to_numpy(), matrix, head["p"].to_numpy(np.int64)))
    (left, a, zero_a), (right, b, zero_b) = sides
    if not len(left) or not len(right):
        return pd.DataFrame(columns=["lang", "source", "item", "value"])
    total = joint_gaps(a, zero_a, b, zero_b, int(heads["width"].iloc[0]))
    x, y = np.nonzero(left[:, None] < right if i == j else np.ones(total.shape, bool))
    return pd.DataFrame({"lang": lang, "source": left[x], "item": right[y], "value": total[x, y]})


def _share(n: str, total: str, n_terms: str = "n_terms") -> Column:
    """A term's frequency with two added to every count, exact for counts of any size."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(28, 0)) * {SCALE}) div ({total} + 2 * {n_terms})")


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source lies from the others of its language, and the terms that set it apart.

    Columns: lang, source, part, item, value and rank.  Rows with part ``pair``
    rank all other sources by their distance, the sum over terms of the squared
    difference of frequencies over their sum.  Rows with part ``term`` are the
    ``top`` terms that the source uses more than its language does.  Terms are
    runs of letters and signs beyond ASCII; each language keeps those in
    ``least_docs`` of its documents or more.  Equal values rank by item.

    A null text has no terms, and a null lang or source is the empty string.
    Sources without terms are compared like others; a language's only source has
    no pair, and repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumn("in_docs", F.sum("n_docs").over(of_term)).withColumn("lang_n", F.sum("n").over(of_term))
    first = F.row_number().over(of_term.orderBy("source")) == 1
    kept = stored(counts.withColumn("first", first).where(F.col("in_docs") >= least_docs).drop("n_docs", "in_docs"), "terms")

    sizes = kept.groupBy("lang").agg(F.count_if("first").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct()
    n_sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    groups = groups.join(totals, ["lang", "source"], "left").join(n_sources, "lang").join(sizes, "lang", "left")
    groups = stored(groups.na.fill(0), "sources")
    cells = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))

    apart = cells.withColumn("q", _share("lang_n", "lang_total")).where("p > q")
    terms = apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))

    # Every block of terms meets every two blocks of sources, under a key of their own.
    n_blocks = F.greatest(F.ceil(F.col("n_terms") / BLOCK_TERMS), F.lit(1)).cast("int")
    n_sides = F.ceil(F.col("n_sources") / BLOCK_SOURCES).cast("int")
    block, side = F.pmod(F.xxhash64("term"), n_blocks).cast("int"), F.pmod(F.xxhash64("source"), n_sides).cast("int")
    widths = cells.where("first").groupBy("lang", block.alias("block")).agg(F.count(F.lit(1)).alias("width"))
    zero = F.when(F.col("n_terms") > 0, _share("0", "total", "greatest(n_terms, 1)")).otherwise(1)
    heads = groups.select("lang", "source", side.alias("side"), n_sides.alias("n_sides"), zero.alias("p"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    heads = heads.join(widths, ["lang", "block"], "left").withColumns({"width": F.coalesce("width", F.lit(0)), "term": F.lit(None).cast("string")})
    columns = ["lang", "block", "side", "n_sides", "source", "term", "p", "width"]
    both = cells.withColumns({"block": block, "side": side, "n_sides": n_sides, "width": F.lit(None).cast("bigint")}).select(columns).unionByName(heads.select(columns))
    met = both.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_sides") - 1)))
    met = met.withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")})
    gaps = met.groupBy("lang", "block", "i", "j").applyInPandas(_block_gaps, "lang string, source string, item string, value bigint")
    gaps = stored(gaps.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "gaps")
    pairs = gaps.unionByName(gaps.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")).withColumn("part", F.lit("pair"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
