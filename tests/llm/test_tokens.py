"""Token counts, token files and packing against plain encoding, on texts made up for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.encoding import TextEncoder, tokenizer_path
from shelfwise.llm.packing import pack_documents, piece_lengths, sequence_lengths
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_files import KeyIndex, read_token_files, write_token_files

TEXTS = [
    "", "  ", "a  b", " a", "a ", "a\n b", "a \n b\t c", "x<|endoftext|> y", "don't  stop 's", "É é é e", "a\x85b \x1c c", "日本 語",
    "a\n\nb", "a \n\nb \n", "\n", "it.\nOf the. (x) [y] 12a 3.4", "²a ½ b²", "x÷y×z a÷ ÷", "word " * 3000, "ab" * 20000, "\U0001d4b3 y 1 23 456", "p<|x b|> q", "\0a \x01b", "a\nb c\nd. e", "\na b", " a\u3000b \u3000c", "Same words. Same words.",
]
SCHEMA = "doc_id bigint, text string, ids string"
ROWS = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (None, None, None), (3, "a second text with this id", "y"), (99, None, "y")]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder, plain = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    assert encoder.by_piece
    for _ in range(2):
        for text, raw in zip(TEXTS, encoder.ids(pa.array(TEXTS)), strict=True):
            assert np.frombuffer(raw, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_latin_1_character_beside_letters_digits_and_signs(name):
    texts = [t for c in map(chr, range(256)) for t in (f" n{c}", f"5{c}m", f"1{c}ed x", f"a {c}", f"({c}) {c}{c}b", f"\xe9{c}\xb5 .{c}.")]
    plain = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
    got = TextEncoder(tokenizer_path(name)).ids(pa.array(texts))
    assert [t for t, raw, want in zip(texts, got, plain, strict=True) if np.frombuffer(raw, "<u4").tolist() != want.ids] == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts(spark, name):
    got = count_tokens(spark.createDataFrame(ROWS, SCHEMA), tokenizer_path(name), limit=5).collect()
    whole = TextEncoder(tokenizer_path(name))
    want = [(i, len((t or "").encode()), n, n > 5) for (i, t, _), n in zip(ROWS, map(len, whole.encode([t or "" for _, t, _ in ROWS])), strict=True)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_files_give_back_every_document(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    path = tokenizer_path("word_bpe_49k.json")
    folder, shards = write_token_files(docs, path, end_id=2)
    got = read_token_files(docs.unionByName(spark.createDataFrame([(1000, "", "")], SCHEMA)), folder, shards).collect()
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    plain, start, want = Tokenizer.from_file(path), 0, [(1000, None, None, None)]
    for i, text, _ in order:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(repr((r[0], r[1], r[2], r[3] and bytes(r[3]))) for r in got) == sorted(map(repr, want))


@pytest.mark.parametrize("key", [3, None])
def test_repeated_keys_in_different_batches(spark, key):
    docs = spark.createDataFrame([(key, "a"), (key, "b c"), (key, "d e f")], "doc_id bigint, text string").coalesce(1)
    files = write_token_files(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 1)
    try:
        starts = [r.start for r in read_token_files(docs, *files).collect()]
    finally:
        spark.conf.set(size, before)
    assert len(set(starts)) == 3 and None not in starts


def test_key_index_is_minimal_and_knows_absent_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    index = KeyIndex.build(keys, np.arange(len(keys)))
    assert sorted(index.numbers(keys)) == list(range(len(keys)))
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert KeyIndex.build(keys[:0], keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_packing_holds_each_token_once(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = ROWS + [(i, "some words of a text " * (i % 700), "z") for i in range(200, 400)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(7), path, capacity=256, end_id=0).collect()
    plain, sequences, total = Tokenizer.from_file(path), defaultdict(list), 0
    want = sorted(zlib.crc32(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t, _ in rows if i is not None and i >= 200)
    docs = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        docs[p.doc_id].append((p.start, bytes(p.ids)))
        total += p.length
    assert total == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    assert sorted(zlib.crc32(b"".join(x for _, x in sorted(v))) for k, v in docs.items() if k is not None and k >= 200) == want
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
        padding += 256 - at if at & (at - 1) else 0
    assert padding < 0.02 * total


def test_lengths():
    for n in range(3000):
        assert sum(piece_lengths(n, 1024)) == n == sum(sequence_lengths(n, 1024))


def test_path_of_a_given_folder():
    assert tokenizer_path("a.json", "/x") == os.path.join("/x", "a.json")
