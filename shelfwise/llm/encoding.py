"""Token ids and token counts of whole texts, with a memo of repeated pieces.

A tokenizer that splits texts into words before it merges never joins
characters across some places, such as a blank before a visible character.
Texts are cut there, each distinct piece is encoded once, and the pieces' ids
are joined again: the result is the library's own encoding of the whole text.
Texts of tokenizers that aren't known to split so are encoded whole.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: Pieces of a plain text: a run of letters or of other signs, each with the blank before it, or white space.
PIECE = re.compile(rf" ?[{_LETTERS}]+| ?[^ \n{_LETTERS}]+|[ \n]+\Z|[ \n]+(?=[ \n])|\n")
#: What makes a text other than plain: signs that may belong to the letters beside them, and other white space.
OTHER = re.compile(r"['|\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u0100-\U0010ffff]")
#: In other texts a cut lies before a blank that precedes a visible character.
CUT = re.compile(r"(?= \S)")
#: A letter and the sign after it: no tokenizer here joins the two.
AFTER_LETTER = rf"([{_LETTERS}])([!-&(-/:-@\[-`{{}}~])"
#: Texts with a blank or line end before other white space or at the end, or with signs that mark words here.
UNEVEN = r"[ \n]([\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)|[\x{00}-\x{02}]"
#: Pieces that keep their ids when they stand on lines of their own.
ALONE = re.compile(r" ?\S+")
#: Remembered pieces, and words of even texts; beyond it only those of the texts at hand are kept.
MEMO_PIECES, MEMO_WORDS = 200_000, 300_000
#: Longer pieces are not remembered.
MEMO_CHARS = 100
#: Pieces that are encoded in one call.
LINES = 500
#: Bytes of text that are encoded together.
BATCH_BYTES = 4_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    No begin, end or padding tokens are added and nothing is truncated.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.memo: dict = {}  # of pieces
        self.words: dict = {}  # of what stands between blanks
        self.by_piece = False
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.by_piece = splits_into_words(json.loads(model.to_str()))
            self.encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.encode_line = lambda text: model.encode(text, add_special_tokens=False)
        else:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)

    def ids(self, column: pa.Array) -> list[bytes]:
        """The ids of each text (null: none) as little-endian unsigned 32-bit integers."""
        with no_collection():
            return self._column(column, _slices, b"".join, _gathered)

    def counts(self, column: pa.Array) -> list[int]:
        """The number of ids of each text.  One encoder gives either ids or counts."""

        def add(each: list[int], word: np.ndarray, ends: np.ndarray) -> list[int]:
            return np.diff(np.concatenate([[0], np.cumsum(np.array(each, np.int64)[word])])[ends], prepend=0).tolist()

        with no_collection():
            return self._column(column, lambda ids, ends: np.diff(ends, prepend=0).tolist(), sum, add)

    def _column(self, column: pa.Array, values: Callable, join: Callable, gather: Callable) -> list:
        """Each text's value; most texts are cut at their blanks and line ends by Arrow, the others one by one."""
        texts = pc.fill_null(column, "")
        if not self.by_piece:
            return self._joined(texts.to_pylist(), values, join)
        odd = pc.match_substring_regex(texts, UNEVEN)
        even = pc.replace_substring(texts.filter(pc.invert(odd)), "\n", " \x01")
        even = pc.replace_substring_regex(even, AFTER_LETTER, "\\1 \x02\\2")
        words = pc.split_pattern(pc.binary_join_element_wise("\0", even, ""), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) > MEMO_WORDS:  # what is in use now is likely to come again
            self.words = {w: self.words[w] for w in distinct if w in self.words}
        new = [w for w in distinct if w not in self.words]
        short = [w for w in new if len(w) <= MEMO_CHARS and w[0] != "\x01" and w != "\0"]
        for i in range(0, len(short), LINES):
            self.words.update(zip(short[i : i + LINES], values(*self._lines([_as_written(w) for w in short[i : i + LINES]])), strict=True))
        new = [w for w in new if w not in self.words]
        self.words.update(zip(new, self._joined([_as_written(w) for w in new], values, join), strict=True))
        found = iter(gather([self.words[w] for w in distinct], coded.indices.to_numpy(), words.offsets.to_numpy()[1:]))
        other = iter(self._joined(texts.filter(odd).to_pylist(), values, join))
        return [next(other if o else found) for o in odd.to_pylist()]

    def _joined(self, texts: list[str], values: Callable, join: Callable) -> list:
        """``values(ids, ends)`` gives one value for each piece from all their ids; ``join`` puts a text's together."""
        if not self.by_piece:
            return values(*_chained(self.encode(texts)))
        cut = [(CUT.split if OTHER.search(t) else PIECE.findall)(t) for t in texts]
        here = set().union(*cut)
        if len(self.memo) > MEMO_PIECES:  # what is in use now is likely to come again
            self.memo = {p: self.memo[p] for p in here & self.memo.keys()}
        new = here - self.memo.keys()
        lines = [p for p in new if len(p) <= MEMO_CHARS and ALONE.fullmatch(p)]
        for i in range(0, len(lines), LINES):
            self.memo.update(zip(lines[i : i + LINES], values(*self._lines(lines[i : i + LINES])), strict=True))
        rest = list(new.difference(lines))
        self.memo.update(zip(rest, values(*_chained(self.encode(rest))), strict=True))
        get = self.memo.__getitem__
        out = [join(map(get, p)) for p in cut]
        for p in rest:
            if len(p) > MEMO_CHARS:
                del self.memo[p]
        return out

    def _lines(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many short pieces from one call, told apart by their places in the joined text."""
        found = self.encode_line("\n".join(pieces))
        at = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        piece = np.searchsorted(ends, at)
        own = at != ends[np.minimum(piece, len(pieces) - 1)]  # the others are line ends
        return np.array(found.ids, "<u4")[own], np.searchsorted(piece[own], np.arange(1, len(pieces) + 1))


@cache
def worker_encoder(path: str, use: str) -> TextEncoder:
    """The encoder that all tasks of a Python worker share for one ``use`` ("ids" or "counts")."""
    return TextEncoder(path)


@contextmanager
def no_collection() -> Iterator[None]:
    """Pause the search for reference cycles, which many small lists set off and which finds none here."""
    was = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was:
            gc.enable()


def _as_written(word: str) -> str:
    """A word of an even text with the blank or line end before it, which a text's first word and a sign after a letter lack."""
    return word[1:] if word[0] in "\0\x02" else "\n" + word[1:] if word[0] == "\x01" else " " + word


def _chained(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), "<u4"), np.cumsum([len(x) for x in lists], dtype=np.int64)


def _slices(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
    return [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _gathered(each: list[bytes], word: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids of texts, from those of distinct words, the words in order and where texts end among them."""
    size = np.array([len(x) for x in each], np.int64) // 4
    n = size[word]
    total = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat((np.cumsum(size) - size)[word] - total[:-1], n) + np.arange(total[-1])
    return _slices(np.frombuffer(b"".join(each), "<u4")[at], total[ends])


def splits_into_words(spec: dict) -> bool:
    """Whether the tokenizer of this specification never merges across the cuts.

    True for byte-level splitting with its usual pattern and no added first
    blank, and for a split that leaves out white space; added tokens must not
    hold a cut themselves.
    """
    split = spec.get("pre_tokenizer") or {}
    split = split.get("pretokenizers", [split])[0]
    tokens = spec.get("added_tokens") or []
    if spec.get("post_processor") or any(t["lstrip"] or t["rstrip"] or t["single_word"] or not OTHER.search(t["content"]) or re.search(AFTER_LETTER, t["content"]) or len(t["content"].split()) != 1 for t in tokens):
        return False
    if split.get("type") == "ByteLevel":
        return split["use_regex"] and not split["add_prefix_space"] and not spec.get("normalizer")
    return split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] and r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" in split["pattern"].get("Regex", "")


def by_bytes(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``(begin, end)`` of ``column`` of at most ``most`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return zip(edges[:-1], edges[1:], strict=True)


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in parts that are balanced by bytes of text."""
    for batch in batches:
        for a, b in by_bytes(batch.column(text)):
            if b > a:
                yield batch.slice(a, b - a)
