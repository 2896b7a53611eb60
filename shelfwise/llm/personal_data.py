"""Spans of personal data, from exact patterns and from boosted trees.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers
that pass the checks of their kind.  Wider patterns then propose further spans.
Gradient-boosted trees learn from the first what such data look like, without
being told what the checks test, and score the proposals by their format and
surroundings.  One half of the texts teaches them, the other sets the threshold
above which proposals are added.

All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

# A match can only begin where a run of its first class does, or after the last
# match; saying so keeps the search linear in long runs.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Wider patterns: anything around an at sign, and digits in any grouping.
NEAR_EMAIL = r"(?<![^\s<>()\[\],;:|])[^\s<>()\[\],;:|@]++\s?(?:@|\(at\)|\[at\])\s?[^\s<>()\[\],;:|@]++"
NEAR_NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z])"

#: Decimal places of the scores that are compared with the threshold.
DIGITS = 4
#: Share of the accepted held-out proposals that must be personal data.
PRECISION = 0.95
FEATURES = ("n_chars", "n_digits", "n_letters", "n_marks", "n_groups", "longest_group", "bracket", "at_sign", "mark_before", "letter_before", "mark_after")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(text)).between(12, 19) & F.call_function("luhn_check", _digits(text))
    return F.length(_digits(text)).between(9, 15) if kind == "phone" else F.lit(True)


def _matches(df: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """For each name, the matches of a pattern in ``text`` as an array of start, end and value.

    A column tells which texts can have any.  Matches and the gaps between them
    take turns, so their lengths give the places, in code points.
    """
    none = F.array().cast("array<string>")
    df = df.select("*", *[F.when(may, F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none).alias(f"_{k}") for k, (p, may) in patterns.items()])
    df = df.select("*", *[F.when(F.size(f"_{k}") > 0, F.split("text", p, -1)).otherwise(none).alias(f"_gaps_{k}") for k, (p, _) in patterns.items()])
    return df.select("*", *[_spans(F.col(f"_gaps_{k}"), F.col(f"_{k}")).alias(k) for k in patterns]).drop(*[f"{x}{k}" for k in patterns for x in ("_", "_gaps_")])


def _spans(gaps: Column, found: Column) -> Column:
    def total(texts: Column) -> Column:
        return F.aggregate(texts, F.lit(0), lambda a, x: a + F.length(x))

    def span(value: Column, i: Column) -> Column:
        start = total(F.slice(gaps, 1, i + 1)) + total(F.slice(found, 1, i))
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    return F.transform(found, span)


def _checked(kind: str) -> Column:
    """The matches of a kind that pass its checks, as spans."""
    valid = F.filter(kind, lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("rank"), m["end"], F.lit(kind).alias("kind")))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda b: b["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _features(c: Column) -> Column:
    value, before, after = c["value"], c["before"], c["after"]
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: F.length(g) > 0)
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    flag = lambda test: test.cast("double")
    columns = (
        F.length(value).cast("double"), count("[^0-9]"), count(r"[^\p{L}]"), count(r"[\p{L}0-9+]"), F.size(groups).cast("double"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double"), flag(value.contains("(")), flag(value.contains("@")),
        flag(before.rlike(r"[:=#\"']\s?$")), flag(before.rlike(r"\p{L}\s?$")), flag(after.rlike(r"^\s?[|%\"'=]")),
    )
    return F.struct(*[x.alias(n) for x, n in zip(columns, FEATURES, strict=True)])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, counts of each kind, and base_spans and spans of every row of ``docs``.

    Spans are arrays of start, end (code points, end exclusive) and kind, in
    the order of start, then ``KINDS``.  ``base_spans`` passed the checks;
    ``spans`` has them and what the trees add beside them.  Null and empty
    texts have none.  Each row gives a row, also where ids are null or repeated.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    at, digit = F.col("text").contains("@"), F.col("text").rlike("[0-9]")
    found = _matches(text, {
        "email": (EMAIL, at), "ip": (IP, digit), "card": (CARD, digit), "phone": (PHONE, F.col("text").contains("+")),
        "near_email": (NEAR_EMAIL, at | F.col("text").rlike(r"[(\[]at[)\]]")), "near_number": (NEAR_NUMBER, digit),
    })
    base = F.concat(*map(_checked, KINDS))
    around = lambda m: F.struct(
        m["start"], m["end"], m["value"],
        F.substring("text", F.greatest(m["start"] - 9, F.lit(1)), F.least(m["start"], F.lit(10))).alias("before"), F.substring("text", m["end"] + 1, F.lit(3)).alias("after"),
    )
    rows = stored(found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.array_sort(base).alias("base"),
        F.transform(F.concat("near_email", "near_number"), around).alias("near"),
    ), "personal_data")

    # Proposals that meet a checked span are examples of personal data; the others may be.
    meets = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (F.col("c.start") < b["end"]))
    near = rows.where(F.size("near") > 0).select("row", "base", F.explode("near").alias("c")).select(
        "row", F.col("c.start"), F.col("c.end"), F.length(_digits(F.col("c.value"))).alias("digits"), meets.cast("double").alias("label"), _features(F.col("c")).alias("f"),
    ).select("row", "start", "end", "digits", "label", "f.*")
    near = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(near)
    added = _accepted(near)
    if added is None:
        rows = rows.withColumn("more", F.lit(None).cast(rows.schema["base"].dataType))
    else:
        kind = F.when(F.col("at_sign") > 0, "email").when(F.col("digits") >= 12, "card").otherwise("phone")
        rank = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
        more = added.groupBy("row").agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", kind.alias("kind"))).alias("more"))
        rows = rows.join(more, "row", "left")
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(rows.schema["base"].dataType))))
    return rows.select("doc_id", *map(_count, KINDS), F.col("base").alias("base_spans"), spans.alias("spans"))


def _accepted(near: DataFrame) -> DataFrame | None:
    """The proposals beside checked spans that the trees accept; None if there is nothing to learn from."""
    examples = stored(near.select(F.pmod(F.xxhash64("row"), F.lit(2)).alias("half"), "label", "features"), "examples")
    learn, test = examples.where("half = 0"), examples.where("half = 1")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7, cacheNodeIds=False).fit(learn)
    score = F.round(vector_to_array("probability")[1], DIGITS)
    grades = model.transform(test).groupBy(score.alias("score")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right"))
    threshold, n, right = None, 0, 0.0
    for grade in sorted(grades.collect(), reverse=True):  # one row for each rounded score
        n, right = n + grade["n"], right + grade["right"]
        if right / n >= PRECISION:
            threshold = grade["score"]
    if threshold is None:
        return None
    return model.transform(near.where("label = 0")).where(score >= threshold)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: reduce(lambda a, b: F.concat(a, F.lit(":"), b), [s["kind"], s["start"].cast("string"), s["end"].cast("string")])), ",")
