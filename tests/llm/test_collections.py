"""Importance draws, source comparison and byte-pair encoding against brute force, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm.byte_pairs import decode_ids, encode_texts, safe_parts, vocabulary
from shelfwise.llm.divergence import audit_sources, joint_gaps
from shelfwise.llm.encoding import tokenizer_path
from shelfwise.llm.importance import draw_similar
from shelfwise.llm.substring_crcs import LANE, RunningCrcs

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdé9", k=RNG.randint(1, 6))) for _ in range(90)]
# Columns of the results' names stand in the input too.
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, p string, ids string"


def sentence(n: int) -> str:
    return "".join(w + RNG.choice([" ", ", ", "\n", "-"]) for w in RNG.choices(VOCABULARY, k=n))


ROWS = [(i, sentence(RNG.randint(0, 80)), RNG.choice(["en", "fr"]), RNG.choice(["a", "a", "b", "c", "ß"])) for i in range(150)]
ROWS += [(200, None, "en", "silent"), (201, "", "fr", None), (202, "… 12 !", None, "a"), (203, ROWS[0][1].upper(), "en", "a"), (204, ROWS[0][1], "en", "a")]
ROWS += [(205, ROWS[1][1], *ROWS[1][2:])] * 2 + [(206, "aé " * 9000, "en", "c"), (207, "Ab" * 40_000, "fr", "b"), (208, "only one", "it", "x")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "s", "p", "i") for r in rows], SCHEMA)


def test_substring_crcs():
    data = np.frombuffer(RNG.randbytes(3 * LANE), np.uint8)
    places = np.sort(np.array([[RNG.randint(0, len(data)) for _ in range(300)] for _ in range(2)]), axis=0)
    places[:, :3] = [[0, 0, LANE], [len(data), 0, 2 * LANE]]
    got = RunningCrcs(data).between(*places)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in places.T]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_of_similar_documents(spark, longest):
    target = ["bad 9 cé", sentence(50), None, ""]

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % 500 for r in runs], len(words)

    s, t = (Counter(b for x in texts for b in features(x)[0]) for texts in ([r[1] for r in ROWS], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    want, scores = [], []
    for i, text, *_ in ROWS:
        found, n_words = features(text)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, len(found), weight, score))
        if n_words >= 20:
            scores.append((-score, i))
    drawn = sorted(scores)[: 30 * len(scores) // 100]
    places = defaultdict(list)
    for n, (_, i) in enumerate(drawn, 1):
        places[i].append(n)
    want = [(*r, places[r[0]].pop(0) if places[r[0]] else None) for r in want]
    items = spark.createDataFrame([(x,) for x in target], "text string")
    got = draw_similar(table(spark, ROWS), items, percent=30, longest=longest, buckets=500, seed=7)
    assert sorted(map(str, (tuple(r)[:5] for r in got.collect()))) == sorted(map(str, want))
    none = draw_similar(table(spark, [(None, "a " * 30, "", "")]), items)
    assert [(r.n_features, r.score, r["rank"]) for r in none.collect()] == [(59, None, None)]
    assert draw_similar(table(spark, []), items.limit(0)).count() == 0


def compared(rows, least, top):
    """Every source against every other, term by term."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), {(g or "", s or "") for *_, g, s in rows}
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def p(count, t, kept=kept):
            return 1 + 10**9 * (count[t] + 2) // (sum(count[k] for k in kept) + 2 * len(kept))

        f = lambda a, b: (a - b) ** 2 // (a + b)
        own = {t: p(counts[lang, source], t) for t in kept}
        pairs = [(sum(f(own[t], p(counts[g], t)) for t in kept), g[1]) for g in groups if g[0] == lang and g[1] != source]
        terms = [(f(own[t], p(whole, t)), t) for t in kept if counts[lang, source][t] and own[t] > p(whole, t)]
        for part, found, n in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:n]
            out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "block"), [(10, 1024), (2, 16), (10**6, 1024)])
def test_sources_compared(spark, monkeypatch, least, block):
    monkeypatch.setattr("shelfwise.llm.divergence.BLOCK_TERMS", block)
    monkeypatch.setattr("shelfwise.llm.divergence.BLOCK_SOURCES", 2 if block == 16 else 32)
    got = audit_sources(table(spark, ROWS), least_docs=least, top=4)
    assert sorted(map(tuple, got.collect())) == compared(ROWS, least, 4)
    assert audit_sources(table(spark, [])).count() == 0


def test_joint_walk_of_sparse_rows():
    rng = np.random.default_rng(3)
    a, b = (np.where(rng.random((n, 37)) < 0.1, rng.integers(50, 90, (n, 37)), 0) for n in (5, 9))
    a[:, 8:24] = b[:, 8:24] = 0
    zero_a, zero_b = rng.integers(1, 9, 5), rng.integers(1, 9, 9)
    x, y = np.where(a, a, zero_a[:, None])[:, None], np.where(b, b, zero_b[:, None])
    want = ((x - y) ** 2 // (x + y)).sum(axis=2) + 13 * ((zero_a[:, None] - zero_b) ** 2 // (zero_a[:, None] + zero_b))
    assert (joint_gaps(a, zero_a, b, zero_b, 50) == want).all()


def test_byte_pair_round_trip(spark):
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    odd = [(300, "it's  'So' \t\n\n x y  7½ 한국어，日本 <|endoftext|> 👩‍👧", "", ""), (None, " \n ", None, None)]
    rows = [r[:1] + (r[1],) for r in ROWS + odd]
    got = decode_ids(encode_texts(table(spark, ROWS + odd), ranks), ranks).collect()
    whole = vocabulary(ranks)
    want = [(i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows]
    assert sorted(map(repr, ((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got))) == sorted(map(repr, want))
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)
    assert encode_texts(table(spark, []), ranks).count() == 0


def test_parts_keep_the_encoding():
    whole = vocabulary(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    signs = ["a", "Bé", "'s", "'ll", " ", "  ", "\n", "\t", " ", "12", ",", ".", "。", "字", "か", "각", "×", "ª", "!"]
    for _ in range(300):
        text = "".join(RNG.choices(signs, k=200))
        parts = list(safe_parts(text, 7))
        assert "".join(parts) == text
        assert [i for p in parts for i in whole.encode_ordinary(p)] == whole.encode_ordinary(text)
