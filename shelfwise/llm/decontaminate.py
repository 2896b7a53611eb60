"""Finding benchmark items in training texts by BM25 search.

The items are the indexed documents and every passage of every training text is
a query.  A passage retrieves the items whose BM25 score reaches a share of
their score for their own text.  Items lie in blocks, and each term has a
largest score per block; passages and blocks whose sums of these stay below the
threshold are passed over without scoring an item.  What is retrieved counts
only if the text also repeats the item's question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import by_bytes
from shelfwise.llm.words import Words, runs_of

#: Items that share the largest score of each term.
BLOCK = 8
#: Scores of terms in blocks that are added up at once.
SCORES = 2_000_000
#: An item's share of its own BM25 score that a passage must reach.
THRESHOLD = 0.5
#: Share of an item's word shingles that the text must repeat, in all and in question and answer each.
OVERLAP, PART_OVERLAP = 0.8, 0.5
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75


def question_and_answer(text: str, start: np.ndarray, end: np.ndarray) -> tuple[slice, slice]:
    """An item's parts among its words, which lie from ``start`` to ``end`` in its bytes.

    They reach up to its last question mark and from there on, or are its first
    and second half.  A word that holds the end of the question and the
    beginning of the answer, as around a no-break space, belongs to both.
    """
    found = re.fullmatch(r"(.*\?)\s*(\S.*)", text, re.DOTALL)
    if found:
        asked, answer = (len(text[:at].encode()) for at in (found.end(1), found.start(2)))
        return slice(0, int(np.searchsorted(start, asked))), slice(int(np.searchsorted(end, answer, "right")), None)
    half = (len(start) + 1) // 2
    return slice(0, half), slice(half, None)


class Postings:
    """Where each term occurs, and its score there."""

    def __init__(self, term: np.ndarray, place: np.ndarray, score: np.ndarray, n_terms: int, n_places: int):
        self.first = np.searchsorted(term, np.arange(n_terms + 1))
        self.place, self.score, self.n_places = place.astype(np.int32), score.astype(np.float32), n_places

    def sums(self, terms: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        """For each of ``n_rows`` sets of terms (``row`` says whose each one is), the summed scores at every place."""
        n = self.first[terms + 1] - self.first[terms]
        at = _ranges(self.first[terms], n)
        return np.bincount(np.repeat(row, n) * self.n_places + self.place[at], self.score[at], n_rows * self.n_places).reshape(n_rows, -1)


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` numbers from each of ``first`` on."""
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


class ItemIndex:
    """An inverted index of (item_id, text) pairs, with the block maxima of each term."""

    def __init__(self, items: list[tuple]):
        items = sorted(items, key=lambda x: len(x[1].split()))  # items of a block are alike in length
        words = Words(pa.array([t for _, t in items], pa.string()))
        size = np.diff(words.first)
        self.ids, self.span = [i for i, _ in items], int(size.max(initial=64))
        hashes = words.hashes()
        self.terms, term = np.unique(hashes, return_inverse=True)
        # A posting is a term and an item that has it; they lie by term, then by item.
        posting, count = np.unique(term * len(items) + np.repeat(np.arange(len(items)), size), return_counts=True)
        term, item = np.divmod(posting, len(items))
        having = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(items) - having + 0.5) / (having + 0.5))
        score = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size * len(items) / max(size.sum(), 1))[item])
        share = score / np.bincount(item, score, len(items))[item]  # of the item's own score
        self.postings = Postings(term, item, share, len(self.terms), len(items))
        new = np.flatnonzero(np.diff(term * len(items) + item // BLOCK, prepend=-1))
        self.blocks = Postings(term[new], item[new] // BLOCK, np.maximum.reduceat(share, new), len(self.terms), -(-len(items) // BLOCK))
        self.most = np.maximum.reduceat(share, self.postings.first[:-1])
        parts = []
        for (_, text), at, a, b in zip(items, words.offsets, words.first, words.first[1:], strict=False):
            parts.append([hashes[a:b][p] for p in question_and_answer(text, words.start[a:b] - at, words.end[a:b] - at)])
        self.parts = [[(min(SHINGLE_WORDS, len(h)), np.unique(runs_of(h, min(SHINGLE_WORDS, len(h))))) for h in p if len(h)] for p in parts]

    def search(self, column: pa.Array) -> tuple[list[int], list, list[float], list[float], list[float]]:
        """Text number, item_id, BM25 share, question and answer overlap of each item that a text holds."""
        words = Words(column)
        hashes = words.hashes()
        if not len(hashes) or not len(self.terms):
            return [], [], [], [], []
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        # A passage is four strips of words; it begins at each strip of its text.
        strip = -(-self.span // 4)
        strips = -(-np.diff(words.first) // strip)
        text = np.repeat(np.arange(len(strips)), strips)
        ends = np.cumsum(strips)
        begin = words.first[text] + strip * (np.arange(len(text)) - (ends - strips)[text])
        most = np.add.reduceat(np.where(known, self.most[term], 0), begin)
        open_ = np.flatnonzero(_passages(most, ends, text) >= THRESHOLD)
        found: dict[tuple, float] = {}
        size = max(1, SCORES // (self.blocks.n_places * self.span))
        for some in (open_[a : a + size] for a in range(0, len(open_), size)):
            n = np.minimum(begin[some] + 4 * strip, words.first[text[some] + 1]) - begin[some]
            at, row = _ranges(begin[some], n), np.repeat(np.arange(len(some)), n)
            row, own = np.divmod(np.unique((row * len(self.terms) + term[at])[known[at]]), len(self.terms))
            near = (self.blocks.sums(own, row, len(some)) >= THRESHOLD).any(axis=1)[row]
            if near.any():
                scores = self.postings.sums(own[near], row[near], len(some))
                for p, item in np.argwhere(scores >= THRESHOLD).tolist():
                    key = int(text[some[p]]), item
                    found[key] = max(found.get(key, 0.0), float(scores[p, item]))
        out = []
        for (doc, item), score in found.items():
            own = hashes[words.first[doc] : words.first[doc + 1]]
            hits = [np.isin(runs, runs_of(own, n)) for n, runs in self.parts[item]]
            each = [float(h.mean()) for h in hits]
            if min(each) >= PART_OVERLAP and np.concatenate(hits).mean() >= OVERLAP:
                out.append((doc, self.ids[item], score, each[0], each[-1]))
        return tuple(map(list, zip(*out, strict=True))) if out else ([], [], [], [], [])


def _passages(strips: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Sums of four strips from each on, within its text."""
    total = np.concatenate([[0], np.cumsum(strips, dtype=np.float64)])
    at = np.arange(len(strips))
    return total[np.minimum(at + 4, ends[text])] - total[at] + 1e-6  # against rounding


def item_index(items: DataFrame) -> ItemIndex:
    """The index of all rows of ``items`` (item_id, text) with a word.

    A test collection is a list of questions that people wrote, and small
    beside the texts it is searched in.  It is read to the driver, and its
    postings go to every worker: about eight bytes for each different word of an item.
    """
    rows = items.select("item_id", "text").where(r"text rlike '[^\\x20\\x09-\\x0D]'").orderBy("item_id", "text")
    return ItemIndex([(i, t) for i, t in rows.toLocalIterator()])


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """A row for each benchmark item that a text of ``docs`` holds.

    Columns: doc_id, item_id, score (the share of the item's own BM25 score
    that its best passage reaches), question_overlap and answer_overlap (shares
    of their word shingles that the text repeats).  Null and empty texts hold
    nothing; repeated rows and items each give their own rows.
    """
    index = item_index(items)
    doc, item = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in by_bytes(batch.column("text"), 1_000_000):
                part = batch.slice(a, b - a)
                rows, ids, *scores = index.search(part.column("text"))
                if rows:
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), pa.array(ids), *map(pa.array, scores)], names)

    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {doc}, item_id {item}, score double, question_overlap double, answer_overlap double")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts hold no item of ``items``, with all their columns."""
    index = item_index(items)
    place = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in by_bytes(batch.column(place), 1_000_000):
                part = batch.slice(a, b - a)
                clean = np.ones(b - a, bool)
                clean[index.search(part.column(place))[0]] = False
                yield part.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)
