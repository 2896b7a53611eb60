"""The languages of a text, found as a mixture.

Each language has a distribution of letter trigrams.  A text is a sequence of
short segments, each written in one language, and its language shares are those
that make its segments most likely; expectation-maximisation finds them.  A
further language counts only if the likelihood it adds outweighs a penalty that
grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import by_bytes
from shelfwise.llm.words import Words

#: Trigrams are counted in so many buckets, which bounds the model.
BUCKETS = 1 << 16
#: Words in a segment.
SEGMENT = 8
ROUNDS = 20
NO_LANGUAGE = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def trigrams(words: Words) -> np.ndarray:
    """The bucket of the three bytes around each byte of the texts; signs other than letters, and what lies beyond a text, count as blanks."""
    data = np.where(_LETTER[words.data], words.data, 32).astype(np.uint32)
    before, after = np.roll(data, 1), np.roll(data, -1)
    full = np.flatnonzero(np.diff(words.offsets))
    before[words.offsets[full]] = after[words.offsets[full + 1] - 1] = 32
    code = (before << np.uint32(16) | data << np.uint32(8) | after) * np.uint32(2654435769)
    return (code >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probabilities of the trigram buckets (rows) in each of ``names`` (columns)."""

    names: list[str]
    log_p: np.ndarray

    def shares(self, column: pa.Array) -> np.ndarray:
        """The share of each language in each text; zeros for a text without words."""
        words = Words(column)
        out = np.zeros((len(column), len(self.names)))
        full = np.flatnonzero(np.diff(words.first))
        if not len(full):
            return out
        n_words = np.diff(words.first)[full]
        counts = -(-n_words // SEGMENT)
        text = np.repeat(np.arange(len(full)), counts)
        begin = words.first[full][text] + SEGMENT * (np.arange(len(text)) - (np.cumsum(counts) - counts)[text])
        each = self.log_p[trigrams(words)]
        # A text's last segment runs on to the next text's first word; the blanks between them say nothing.
        first_word = np.append(words.start, len(each))[words.first[:-1]]
        each[np.arange(len(each)) < np.repeat(first_word, np.diff(words.offsets))] = 0
        fit = np.add.reduceat(each, words.start[begin], axis=0).astype(np.float64)
        out[full] = self._mixtures(fit, np.cumsum(counts) - counts, counts)
        return out

    def _mixtures(self, fit: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Shares from the segments' log-likelihoods; text i has ``counts[i]`` of them from ``first[i]``."""
        alone = np.add.reduceat(fit, first, axis=0)
        best = alone.argmax(axis=1)
        out = np.eye(fit.shape[1])[best]
        at, now = np.arange(len(first)), alone.max(axis=1)
        each = np.take_along_axis(fit, np.repeat(best, counts)[:, None], axis=1)[:, 0]
        while len(at):
            gain = np.add.reduceat(np.maximum(fit - each[:, None], 0), first, axis=0)
            gain[out[at] > 0] = 0
            new, penalty = gain.argmax(axis=1), 1 + np.log(counts)
            open_ = gain.max(axis=1) > penalty  # no shares could gain more than that
            rows = np.repeat(open_, counts)
            at, now, counts, new, penalty, fit = at[open_], now[open_], counts[open_], new[open_], penalty[open_], fit[rows]
            first = np.cumsum(counts) - counts
            if not len(at):
                break
            used = out[at] > 0
            used[np.arange(len(at)), new] = True
            shares, total, each = _maximised(fit, first, counts, used)
            better = total > now + penalty
            out[at[better]] = shares[better]
            rows = np.repeat(better, counts)
            at, now, counts, fit, each = at[better], total[better], counts[better], fit[rows], each[rows]
            first = np.cumsum(counts) - counts
        return out


def _maximised(fit: np.ndarray, first: np.ndarray, counts: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most likely shares of the ``used`` languages, the texts' log-likelihoods and those of the segments."""
    top = fit.max(axis=1, keepdims=True)
    p = np.exp(np.maximum(fit - top, -600))
    shares = used / used.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = np.repeat(shares, counts, axis=0) * p
        part /= part.sum(axis=1, keepdims=True) + 1e-290
        shares = np.add.reduceat(part, first, axis=0) / counts[:, None]
    each = np.log((np.repeat(shares, counts, axis=0) * p).sum(axis=1) + 1e-290) + top[:, 0]
    return shares, np.add.reduceat(each, first), each


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model of every value of ``lang``, from all rows of ``docs`` with a text and a language.

    Each task adds up its trigrams first, and the driver gets no more than
    ``BUCKETS`` numbers for each language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in by_bytes(batch.column("text"), 1_000_000):
                part = batch.slice(a, b - a)
                words, langs = Words(part.column("text")), part.column("lang").dictionary_encode()
                lang = np.repeat(langs.indices.to_numpy(), np.diff(words.offsets))
                n = np.bincount(lang * BUCKETS + trigrams(words), minlength=len(langs.dictionary) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(langs.dictionary.to_pylist(), n, strict=True):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())], ["lang", "bucket", "n"])

    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    np.add.at(table, (counts["bucket"].to_numpy(), np.searchsorted(names, counts["lang"]) if names else []), counts["n"].to_numpy())
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script; a null has none."""
    found = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False)
    return found.to_numpy(zero_copy_only=False)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (its share of the text) and lang_shares (of all its languages).

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if the model has no language.  Columns of these names are replaced.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.names, NO_LANGUAGE], object)
        for batch in batches:
            for a, b in by_bytes(batch.column(place), 1_000_000):
                part = batch.slice(a, b - a)
                known = has_letter(part.column(place)) & bool(model.names)
                shares = model.shares(part.column(place)) * known[:, None] if model.names else np.zeros((b - a, 1))
                found = shares.max(axis=1)
                best = np.where(known, shares.argmax(axis=1), len(model.names))
                text, lang = np.nonzero(shares)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=b - a))])
                each = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[lang], pa.string()), pa.array(shares[text, lang]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(np.minimum(found, 1.0)), each], schema.names)

    docs = docs.drop("lang_pred", "score", "lang_shares")
    place = docs.columns.index("text")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map(F.lit(""), F.lit(0.0)).alias("lang_shares")).schema
    return docs.mapInArrow(predict, schema)
