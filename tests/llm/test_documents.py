"""Document operators against brute force, on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import known_languages
from shelfwise.llm.components import linked_groups
from shelfwise.llm.decontaminate import BLOCK, THRESHOLD, ItemIndex, find_items, without_items
from shelfwise.llm.languages import identify_languages, learn_languages
from shelfwise.llm.minhash import edited, fingerprint_documents, signatures
from shelfwise.llm.personal_data import find_personal_data, listed
from shelfwise.llm.repeated_runs import remove_repeated_runs
from shelfwise.llm.sharding import assign_shards, fill_slots
from shelfwise.llm.simhash import close_pairs, near_duplicates, one_of_each
from shelfwise.llm.similar_texts import BAND_VALUES, similar_texts

SCHEMA = "doc_id bigint, text string, at string, fingerprint string"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(1, 7))) for _ in range(400)]


def words(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


PASSAGE = words(60)
ROWS = [(i, words(RNG.randint(1, 300))) for i in range(60)]
ROWS += [(100, ROWS[7][1]), (101, ROWS[7][1] + " z"), (102, words(30) + " " + PASSAGE + "\n" + words(9)), (103, words(4) + " " + PASSAGE.upper() + " " + words(40))]
ROWS += [(104, None), (105, ""), (106, " \n"), (None, PASSAGE), (None, None), (107, "of " * 5000), (108, "x" * 60000)]


def simhash(text: str) -> int:
    w = text.encode().lower().split()
    runs = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] if len(w) > 2 else [b" ".join(w)] if w else []
    h = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicate_groups(spark):
    got = near_duplicates(table(spark, ROWS)).collect()
    prints = [(i, simhash(t or "")) for i, t in ROWS]
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least = [min((i for (i, _), h in zip(prints, group, strict=True) if h == g and i is not None), default=None) for g in group]
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr((i, f"{p:016x}", c)) for (i, p), c in zip(prints, least, strict=True))
    kept = one_of_each(table(spark, ROWS))
    assert kept.count() == len(set(group))
    assert kept.columns == ["doc_id", "text", "at", "fingerprint"]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_close_pairs(most):
    rng = np.random.default_rng(most)
    group = np.sort(np.where(rng.random(900) < 0.4, 7, rng.integers(0, 300, 900)))
    value = rng.integers(0, 1 << 8 * most, 900).astype(np.uint64)
    got = set(zip(*(x.tolist() for x in close_pairs(group, value, 8 * most, most)), strict=True))
    assert got == {(a, b) for a in range(900) for b in range(a + 1, 900) if group[a] == group[b] and int(value[a] ^ value[b]).bit_count() <= most}


def test_long_chain_is_one_group(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 300), (300, 300), (None, 1)]
    got = {r.member: r.least for r in linked_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(2, 201)} | {500: 300}


def test_repeated_runs(spark):
    rows = [*ROWS, (100, ROWS[7][1])]  # a repeated row
    got = {(r.doc_id, r.n_removed, r.text if r.text is None else " ".join(r.text.split())) for r in remove_repeated_runs(table(spark, rows)).collect()}
    seen, want = set(), set()
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        w = (text or "").split()
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            key = tuple(x.lower() for x in w[k : k + 50])
            if key in seen:
                gone[k : k + 50] = [True] * 50
            seen.add(key)
        want.add((i, sum(gone), None if text is None else " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    assert got == want


def test_repeated_runs_leave_columns_of_any_name(spark):
    rows = [(1, PASSAGE, 1, 2, 3, 4, 5), (2, PASSAGE + " z", 6, 7, 8, 9, 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, at int, _at int, _row int, _runs int, `a.b` int")
    got = sorted(map(tuple, remove_repeated_runs(docs, run=50).collect()))
    assert got == [(*rows[0], 0), (2, "z", *rows[1][2:], 60)]


def test_benchmark_items(spark):
    items = [(i, words(n)) for i, n in enumerate([12, 25, 40, 70, 200])] + [(9, None), (10, " ")]
    rows = ROWS + [(1000 + i, f"{words(50)} {t} {words(20)}") for i, t in items[:5]] + [(2000, " ".join(items[2][1].split()[:15]))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(table(spark, rows), bench).collect()}
    assert found == {(1000 + i, i) for i, _ in items[:5]}
    assert without_items(table(spark, rows), bench).count() == len(rows) - 5
    assert without_items(table(spark, rows), bench.limit(0)).count() == len(rows)


def test_benchmark_items_with_other_white_space(spark):
    joined = lambda n, *at: "".join(w + ("\u202f" if i in at else "\xa0" if -i in at else " ") for i, w in enumerate(words(n).split())).strip()
    texts = [joined(20, 5), joined(20, -4, -13), joined(30, 3, -9, 21), joined(12, -6)]
    texts += [f"{words(12)}?\xa0{words(8)}", f"{words(9)}\xa0?\u202f{words(1)}", f'{words(6)} "{words(5)}?" {words(7)}', f"{words(12)}??", f"é{words(9)}? {joined(9, -3)}"]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    rows = [(i, f"{words(50)} {t} {words(20)}") for i, t in enumerate(texts)]
    # The questions alone are no copies.
    rows += [(100 + i, f"{words(50)} {texts[i].split('?')[0]}? {words(20)}") for i in (4, 8)]
    assert {(r.doc_id, r.item_id) for r in find_items(table(spark, rows), bench).collect()} == {(i, i) for i in range(len(texts))}
    assert {r.doc_id for r in without_items(table(spark, rows), bench).collect()} == {104, 108}


def test_item_search_matches_brute_force():
    """All items whose BM25 score for some passage reaches half of that for their own text, and that the text repeats."""
    items = [(i, words(RNG.randint(3, 60))) for i in range(12 * BLOCK + 3)]
    split = {i: t.split() for i, t in items}
    mean = sum(map(len, split.values())) / len(split)
    having = {w: sum(w in t for t in split.values()) for w in VOCABULARY}

    def score(i: int, passage: set[str]) -> float:
        own = split[i]
        terms = {w: own.count(w) for w in set(own) & passage}
        idf = {w: np.log1p((len(items) - having[w] + 0.5) / (having[w] + 0.5)) for w in terms}
        return sum(idf[w] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(own) / mean)) for w, n in terms.items())

    texts = [" ".join([words(RNG.randint(0, 90)), *(t for _, t in RNG.sample(items, RNG.randint(0, 3))), words(RNG.randint(0, 90))]) for _ in range(60)]
    index = ItemIndex(items)
    got = {(text, i): (s, min(q, a)) for text, i, s, q, a in zip(*index.search(pa.array([*texts, None, ""])), strict=True)}
    strip, want = -(-index.span // 4), {}
    for at, text in enumerate(map(str.split, texts)):
        passages = [set(text[a : a + 4 * strip]) for a in range(0, len(text), strip)]
        for i, own in split.items():
            best = max(score(i, p) for p in passages) / score(i, set(own))
            if best >= THRESHOLD and f" {' '.join(own)} " in f" {' '.join(text)} ":
                want[at, i] = pytest.approx(best, abs=1e-5)
    assert {k: s for k, (s, _) in got.items() if k in want} == want
    assert all(overlap >= 0.5 for _, overlap in got.values())
    assert len(want) > 60 and len(got) < 1.1 * len(want)


def test_languages(spark):
    # Two made-up languages, and texts that hold both.
    one, two = (["".join(RNG.choices(s, k=RNG.randint(2, 6))) for _ in range(80)] for s in ("abcde", "vwxyz"))
    text = lambda *parts: " ".join(w for v, n in parts for w in RNG.choices(v, k=n))
    rows = [(i, text((v, RNG.randint(5, 200))), name) for i in range(200) for v, name in [((one, "one"), (two, "two"))[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = learn_languages(docs.where("doc_id < 100"))
    got = identify_languages(docs.where("doc_id >= 100"), model).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.95 for r in got)
    odd = [(1, text((one, 300), (two, 100)), None), (2, None, "one"), (3, "12 !!", "one"), (4, "", None), (5, "日", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, docs.schema), model).collect()}
    assert abs(got[1].lang_shares["one"] - 0.75) < 0.03 and got[1].lang_pred == "one"
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3 and got[5].lang_pred != "und"
    # A text has the same shares alone and between others.
    short = [(i, RNG.choice(["", " ", "\n"]) + text((RNG.choice([one, two]), RNG.randint(0, 3))) + RNG.choice(["", " ", "."]), None) for i in range(60)]
    together = pa.array([t for _, t, _ in short])
    assert np.array_equal(model.shares(together), np.concatenate([model.shares(together[i : i + 1]) for i in range(60)]))
    assert identify_languages(docs, learn_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "12 !!", None), (3, None, "one"), (4, "", None), (5, "日", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 5}


def test_document_fingerprints(spark):
    got = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in fingerprint_documents(table(spark, ROWS).repartition(6)).collect()}
    order = sorted(((i, t or "") for i, t in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [t.lower().split()] for i in range(max(1, len(w) - 4))}
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        new = edited(text, after)
        r = got[i, len(text), hashlib.sha256(new.encode()).hexdigest()]
        for near, other in ((r.near_edited, new), (r.near_next, after)):
            a, b = shingles(text), shingles(other)
            assert abs(near - len(a & b) / len(a | b)) < 0.2
    assert len({r.fingerprint for (i, *_), r in got.items() if i in (7, 100)}) == 1


def luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    texts = [
        "mail a.b@c.example.com+d@e.f, x@y no", "a@b.c.", "é 1.2.3.4.5.6.7.8 999.1.1.1 0010.0.0.1", "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 4111111111111111",
        "call +1 (555) 010-9999 or +44 20 7946 0958. +1 2", "+1234567890123456", "1" * 3000, "a" * 50000 + "@", "5 " * 3000, "+" * 99, None, "", "\U0001f600 p@q.rs",
    ]
    texts += [f"{words(5)} {x} {words(6)}" for k in range(60) for x in (f"u{k}@mail.example.com", f"10.0.{k}.7", "4111111111111111", str(10**9 + k))]
    got = find_personal_data(table(spark, enumerate(texts))).select("doc_id", listed(F.col("base_spans")).alias("base"), listed(F.col("spans")).alias("spans")).collect()
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    for r in got:
        text = texts[r.doc_id] or ""
        if len(text) < 40000:  # the plain search takes too long on longer runs
            spans = sorted((m.start(), n, m.end(), k) for n, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m))
            assert r.base == ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)
        assert set(filter(None, r.base.split(","))) <= set(r.spans.split(","))


def test_shards_move_little(spark):
    names = [f"s{i}" for i in range(20)]
    slots = fill_slots(names, 10_007)
    assert np.ptp(np.bincount(slots)) <= 1
    fewer = np.array(names)[fill_slots(names[:-1], 10_007)]
    assert (fewer != np.array(names)[slots]).mean() < 0.15
    placed = assign_shards(table(spark, ROWS).withColumn("slot", F.lit("old")), F.col("doc_id"), names, 10_007)
    assert placed.count() == len(ROWS) and placed.where("shard is null").count() == 0


def word_runs(text: str | None) -> set:
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if x]
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)}


@pytest.mark.parametrize("block", [3, 512])
def test_similar_texts_match_brute_force(spark, block):
    rng, rows = random.Random(8), list(ROWS)
    for base in range(3):  # copies with a few words changed, from nearly equal to too different
        text = words(300).split()
        for i in range(25):
            copy = list(text)
            for at in rng.sample(range(300), i // 2):
                copy[at] = f"new{i}x{at}"
            rows.append((1000 + 100 * base + i, " ".join(copy)))
    rows += [(2000 + i, PASSAGE + " " + words(60)) for i in range(30)]  # one passage in many texts
    sets = [word_runs(t) for _, t in rows]
    group = list(range(len(rows)))
    links = [(a, b) for a in range(len(rows)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    least = [min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group]
    got = similar_texts(table(spark, rows), block=block).select("doc_id", "group_id").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, g)) for (i, _), g in zip(rows, least, strict=True))


def test_most_pairs_of_similarity_08_share_a_band():
    rng, near = np.random.default_rng(6), []
    for _ in range(400):  # 180 of 220 words' runs in common, give or take the edges
        common, a, b = ([f"w{x}" for x in rng.integers(0, 1 << 40, n)] for n in (180, 20, 20))
        near.append((signatures([" ".join(common + a), " ".join(common + b)]).reshape(2, -1, BAND_VALUES)))
    found = [(x == y).all(axis=1).any() for x, y in near]
    assert np.mean(found) > 0.98


def test_no_texts_have_no_groups(spark):
    assert similar_texts(table(spark, [])).collect() == []
