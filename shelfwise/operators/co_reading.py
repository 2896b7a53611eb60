"""Books that the same readers read.

Pairing the books of one reader is quadratic in their number, and shuffling the
pairs would cost far more than the ratings.  So the books are dealt to parts, and
a reader's list goes once to each part that holds any of their books.  All pairs
of a book are made and counted in its part, and never leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.positions import with_positions
from shelfwise.operators.ratings import ITEM, USER

#: Parts that the books are dealt to; each is counted by a task of its own.
PARTS = 1024


def _dealt(left: DataFrame, right: DataFrame, parts: int) -> DataFrame:
    """Each reader's books of ``left`` in one part, and all theirs of ``right``, as a row of lists."""
    a, b = ([c for c in rows.columns if c != USER] for rows in (left, right))
    part = F.pmod(F.xxhash64(a[0]), F.lit(parts)).cast("int").alias("part")
    mine = left.groupBy(USER, part).agg(*[F.collect_list(c).alias(c) for c in a])
    return mine.join(right.groupBy(USER).agg(*[F.collect_list(c).alias(c) for c in b]), USER)


def _paired(lists: DataFrame, a: list[str], b: list[str], parts: int) -> DataFrame:
    """Every two books of each row of ``lists``, made in the task of its part."""
    rest = [c for c in lists.columns if c not in (*a, *b)]
    rows = lists.repartitionById(parts, F.col("part")).select(*rest, F.inline(F.arrays_zip(*a)), *b)
    return rows.select(*rest, *a, F.inline(F.arrays_zip(*b)))


def common_readers(left: DataFrame, right: DataFrame, met: Column, parts: int = PARTS) -> DataFrame:
    """Each row of ``left`` with each of ``right`` that has a common reader and ``met``, and n_common, the number of those readers.

    Both tables have one row for each reader and book: the reader, the book's
    number and what else is known of the book.  The result is partitioned by
    ``part``, which follows from the left book.
    """
    a, b = ([c for c in rows.columns if c != USER] for rows in (left, right))
    rows = _paired(_dealt(left, right, parts).drop(USER), a, b, parts)
    return rows.where(met).groupBy("part", *a, *b).agg(F.count(F.lit(1)).alias("n_common"))


def numbered_books(pairs: DataFrame) -> DataFrame:
    """asin, pos and n of every book: a number in the order of the ids, which stands for it while pairs are counted, and its readers."""
    placed, _ = with_positions(pairs.groupBy(ITEM).agg(F.count(F.lit(1)).cast("int").alias("n")), [F.col(ITEM)])
    return placed.select(ITEM, F.col("pos").cast("int").alias("pos"), "n")


def association(both: Column, a: Column, b: Column, readers: int) -> Column:
    """Twice the log-likelihood ratio of two books being read together against by chance.

    Each group adds O·ln(O/E) - O + E.  The last two terms cancel over the four
    groups, and with them no group is negative, so weak links keep their digits.
    """
    n = F.lit(readers)
    excess = (both * n - a * b) / n  # by how much the first group differs from chance; the others by as much
    total = F.lit(0.0)
    for size, left, right, sign in ((both, a, b, 1), (a - both, a, n - b, -1), (b - both, n - a, b, -1), (n - a - b + both, n - a, n - b, 1)):
        expected = left.cast("double") * right / n
        total += F.when(size == 0, expected).otherwise(size * F.log1p(sign * excess / expected) - sign * excess)
    return 2 * total


def also_read(pairs: DataFrame, k: int = 10) -> DataFrame:
    """asin, neighbour, rank, n_common and score: the ``k`` books most tied to each one by their readers.

    Only books that share more readers than chance explains are tied; equal
    scores go to the smaller id.  ``pairs`` has one row for each reader and book
    and should be a written table, as it is read several times.
    """
    readers = pairs.select(USER).distinct().count()
    books = numbered_books(pairs)
    numbered = pairs.select(USER, ITEM).join(books, ITEM)
    side = lambda x: numbered.select(USER, F.col("pos").alias(x), F.col("n").alias(f"n_{x}"))
    counted = common_readers(side("a"), side("b"), F.col("a") != F.col("b"))
    n_a, n_b = F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint")
    tied = counted.where(F.col("n_common") * readers > n_a * n_b)
    score = association(F.col("n_common"), F.least(n_a, n_b), F.greatest(n_a, n_b), readers)  # the same digits for equal links
    place = F.row_number().over(Window.partitionBy("part", "a").orderBy(F.desc("score"), "b"))
    best = tied.withColumn("score", score).withColumn("rank", place).where(F.col("rank") <= k)
    name = lambda x, column: books.select(F.col("pos").alias(x), F.col(ITEM).alias(column))
    return best.join(name("a", ITEM), "a").join(name("b", "neighbour"), "b").select(ITEM, "neighbour", "rank", "n_common", "score")


def list_reasons(listed: DataFrame, pairs: DataFrame, least: float = 3.5) -> DataFrame:
    """reviewerID, position, productID, reason, n_common and share of every row of ``listed`` (the first three columns).

    The reason is the book that the reader rated ``least`` or better whose
    readers most often read the listed one too; share says how often.  Equal
    shares go to more common readers, then to the smaller id.  Without a common
    reader the last three are null.  Both tables are read several times.
    """
    books = numbered_books(pairs)
    numbered = pairs.join(books, ITEM).select(USER, F.col("pos").alias("a"), F.col("n").alias("n_a"), "rating")
    wanted = listed.join(books.select(F.col(ITEM).alias("productID"), F.col("pos").alias("b")), "productID").select(USER, "b").distinct()
    liked = numbered.where(F.col("rating") >= least).join(wanted.select(USER).distinct(), USER, "left_semi").select(USER, "a", "n_a")
    known = lambda rows, x: numbered.withColumnRenamed("a", x).join(rows.select(x).distinct(), x, "left_semi")
    read = _dealt(known(liked, "a").select(USER, "a", "n_a"), known(wanted, "b").select(USER, "b"), PARTS)
    # Who asks for a pair of books goes to its part as well, so the counts stay where they are.
    lists = read.withColumn(USER, F.lit(None).cast("string")).unionByName(_dealt(liked, wanted, PARTS))
    rows = _paired(lists, ["a", "n_a"], ["b"], PARTS).where("a != b").groupBy("part", "a", "n_a", "b", USER).agg(F.count(F.lit(1)).alias("n"))
    n_common = F.sum(F.when(F.col(USER).isNull(), F.col("n"))).over(Window.partitionBy("part", "a", "b"))
    found = rows.withColumn("n_common", n_common).where(F.col(USER).isNotNull() & (F.col("n_common") > 0))
    found = found.select(USER, "b", (-F.col("n_common") / F.col("n_a")).alias("share"), (-F.col("n_common")).alias("n_common"), "a")
    best = found.groupBy(USER, "b").agg(F.min(F.struct("share", "n_common", "a")).alias("best")).select(USER, "b", "best.*")
    name = lambda x, column: books.select(F.col("pos").alias(x), F.col(ITEM).alias(column))
    best = best.join(name("a", "reason"), "a").join(name("b", "productID"), "b")
    rows = listed.join(best, [USER, "productID"], "left")
    return rows.select(USER, "position", "productID", "reason", (-F.col("n_common")).alias("n_common"), (-F.col("share")).alias("share"))
