"""Removing runs of words that stood in an earlier text.

Copied passages seldom keep their line breaks, so a line here is a run of a few
words, beginning at any word.  Of the hashes of neighbouring lines, the smallest
is kept: wherever texts share a long enough run, they keep the same line of it.
Lines kept more than once show where texts may repeat each other; around them,
all runs of the full length are compared, which extends each match both ways,
and every run that occurred before is deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.encoding import by_bytes
from shelfwise.llm.words import Words, mix, runs_of

LINE_WORDS = 16
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def sliding(x: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``n`` values."""
    size = 1
    while 2 * size <= n:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - n + size], x[n - size :]) if n > size else x


def kept_lines(words: Words, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the lines that are the smallest of a run of ``run`` words."""
    size = np.diff(words.first)
    lines = runs_of(words.hashes(), LINE_WORDS)
    n = run - LINE_WORDS + 1
    if len(lines) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Lines across two texts, and those of texts too short for a run, never win.
    left = np.repeat(np.where(size >= run, words.first[1:], 0), size)[: len(lines)] - np.arange(len(lines))
    lines = np.where(left >= LINE_WORDS, np.minimum(lines, _NONE - np.uint64(1)), _NONE)
    pad = np.zeros(n - 1, np.uint64)
    least = sliding(lines, n, np.minimum)
    kept = np.flatnonzero((sliding(np.concatenate([pad, least, pad]), n, np.maximum) == lines) & (lines != _NONE))
    return lines[kept], kept


def remove_repeated_runs(docs: DataFrame, run: int = 50) -> DataFrame:
    """``docs`` with all runs of ``run`` words that occur earlier deleted from ``text``.

    Texts come in the order of doc_id (null first), equal ids in that of a hash
    of the text; a run also counts as earlier in its own text.  ASCII letters
    compare without case, and any white space parts words.  All other
    characters stay, and so do the other columns; n_removed counts the deleted
    words and replaces a column of that name.  Rows equal in doc_id and text
    count as one, and are left with the same text.  Null texts stay null.
    """
    docs = docs.drop("n_removed")
    names = docs.columns
    plain = [c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(names)]  # no clash with those added here
    docs = docs.toDF(*plain).withColumn("_row", F.xxhash64("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", "_row", "at"]

    # Batches settle what they can: of a line or run that is common to many
    # texts, each sends on one place, so no key gathers all of them.
    def lines_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_ranges(batches):
            words = Words(part.column("text"))
            lines, at = kept_lines(words, run)
            text = np.searchsorted(words.first, at, "right") - 1
            # A text that another repeats as a whole is one place more, before its first word.
            whole = np.flatnonzero(np.diff(words.first) >= run)
            lines = np.concatenate([lines, whole_texts(words)[whole]])
            text, at = np.concatenate([text, whole]), np.concatenate([at - words.first[text], np.full(len(whole), -1)])
            sent, first = _firsts(part, lines, text, at)
            again = np.bincount(first, minlength=len(lines))[first] > 1
            again[at < 0] = (part.column("_row").to_numpy()[text] != part.column("_row").to_numpy()[text[first]])[at < 0]
            yield _places(part, lines, text, at, sent, again)

    def runs_around(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_ranges(batches):
            words = Words(part.column("text"))
            at = part.column("at")
            text, at = np.repeat(np.arange(len(part)), pc.list_value_length(at).to_numpy()), at.flatten().to_numpy()
            copies = np.zeros(len(part), bool)
            copies[text[at < 0]] = True
            text, at = text[~copies[text]], at[~copies[text]]
            line = words.first[text] + at
            first = np.maximum(line + LINE_WORDS - run, words.first[text])
            last = np.minimum(line, words.first[text + 1] - run)
            change = np.zeros(len(words.start) + 2, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, last + 1, -1)
            begin = np.flatnonzero(np.cumsum(change) > 0)
            text = np.searchsorted(words.first, begin, "right") - 1
            runs = runs_of(words.hashes(), run)[begin]
            row, at = part.column("_row").to_numpy()[text], begin - words.first[text]
            sent, first = _firsts(part, runs, text, at)
            again = (row != row[first]) | (at != at[first])
            copies = np.flatnonzero(copies)
            none = np.zeros(len(copies), bool)
            yield _places(
                part, np.concatenate([runs, copies.astype(np.uint64)]), np.concatenate([text, copies]), np.concatenate([at, np.full(len(copies), -1)]),
                np.concatenate([sent, none]), np.concatenate([again, ~none]),
            )

    schema = f"hash bigint, doc_id {kind}, _row bigint, at int, again boolean"
    same = Window.partitionBy("hash").orderBy(*order)
    earlier = (F.first("_row").over(same) != F.col("_row")) | (F.first("at").over(same) != F.col("at"))
    repeated = F.col("again") | earlier | ((F.col("at") >= 0) & F.lead("at").over(same).isNotNull())
    lines = docs.select("doc_id", "text", "_row").mapInArrow(lines_of, schema).withColumn("again", repeated).where("again")
    at_lines = lines.groupBy("_row").agg(F.collect_set("at").alias("at"))  # no more than a text has words
    # All columns go along, so that both joins use one shuffle of the texts.
    near = docs.join(at_lines.hint("shuffle_hash"), "_row")
    runs = near.mapInArrow(runs_around, schema).withColumn("again", F.col("again") | earlier).where("again")
    later = runs.groupBy("_row").agg(F.collect_set("at").alias("_runs")).hint("shuffle_hash")

    text_at = plain.index("text")

    def delete(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at).to_pylist(), [0] * len(batch)
            runs = batch.column(len(plain))
            for i in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist():
                texts[i], removed[i] = without_runs(texts[i], runs[i].values.to_numpy(), run)
            arrays = batch.columns[: len(plain)]
            arrays[text_at] = pa.array(texts, arrays[text_at].type)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(removed, pa.int64())], schema.names)

    schema = docs.select(*plain, F.lit(0).cast("bigint").alias("n_removed")).schema
    return docs.join(later, "_row", "left").select(*plain, "_runs").mapInArrow(delete, schema).toDF(*names, "n_removed")


def text_ranges(batches: Iterable[pa.RecordBatch], most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` bytes of text, one row at least."""
    for batch in batches:
        for a, b in by_bytes(batch.column("text"), most):
            if b > a:
                yield batch.slice(a, b - a)


def whole_texts(words: Words) -> np.ndarray:
    """A hash of all words of each text, in their order."""
    n = np.diff(words.first)
    place = np.arange(len(words.start)) - np.repeat(words.first[:-1], n)
    total = np.zeros(len(words.start) + 1, np.uint64)
    np.cumsum(mix(words.hashes() + mix(place.astype(np.uint64))), out=total[1:])
    return mix(total[words.first[1:]] - total[words.first[:-1]])


def _firsts(part: pa.RecordBatch, hashes: np.ndarray, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each place is the first of its hash, by doc_id, row and place, and which one is."""
    keys = pa.table({"a": part.column("doc_id"), "b": part.column("_row")})
    rank = np.empty(len(part), np.int64)
    rank[pc.sort_indices(keys, [("a", "ascending"), ("b", "ascending")], null_placement="at_start").to_numpy()] = np.arange(len(part))
    order = np.lexsort((at, rank[text], hashes))
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])[: len(order)]
    first, sent = np.empty(len(order), np.int64), np.empty(len(order), bool)
    first[order], sent[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))], new
    return sent, first


def _places(part: pa.RecordBatch, hashes: np.ndarray, text: np.ndarray, at: np.ndarray, sent: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    """Places (text, at) with their hashes, to be compared with other batches if ``sent``.

    ``again`` marks those that are known to repeat another; others are left out
    unless sent, and what isn't sent gets a key of its own.
    """
    row = part.column("_row").to_numpy()[text]
    own = mix(mix(row.view(np.uint64)) + at.astype(np.uint64))
    key, rows = np.where(sent, hashes, own), pa.array(text)
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part.column("doc_id").take(rows), pa.array(row), pa.array(at.astype(np.int32)), pa.array(again)], ["hash", "doc_id", "_row", "at", "again"])


def without_runs(text: str, at: np.ndarray, run: int) -> tuple[str, int]:
    """``text`` without the ``run`` words from each place in ``at`` (-1: without any word), with the white space after them; words removed."""
    words, raw = Words(pa.array([text])), text.encode()
    if at.min() < 0:
        at = np.arange(len(words.start) - run + 1)
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + run, -1)
    gone = np.cumsum(change)[:-1] > 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    starts, out, done = [*words.start.tolist(), len(raw)], [], 0
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        out.append(raw[done : starts[a]])
        done = starts[b]
    return b"".join([*out, raw[done:]]).decode(), int(gone.sum())
