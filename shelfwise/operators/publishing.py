"""The lists that readers see: short ones are filled up with popular books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.positions import with_positions
from shelfwise.operators.ratings import ITEM, USER
from shelfwise.sources.workspace import new_run_dir, write_parquet

#: Popularity ranks whose rated books are put in order together.
RANKS = 1000


def books_by_popularity(pairs: DataFrame) -> DataFrame:
    """Every book of ``pairs`` with its rank, from 1, by number of pairs, then id; written as a table."""
    counts = pairs.groupBy(F.col(ITEM).alias("productID")).agg(F.count(F.lit(1)).alias("n"))
    ranked, _ = with_positions(counts, [F.desc("n"), F.asc("productID")])
    return write_parquet(ranked.select("productID", (F.col("pos") + 1).alias("rank")), f"{new_run_dir(pairs.sparkSession, 'popular')}/books")


def free_ranks(readers: DataFrame, taken: DataFrame) -> DataFrame:
    """reviewerID, nth and rank: for each row of ``readers`` (reviewerID, need) its ``need`` smallest ranks that are not ``taken``.

    ``taken`` (reviewerID, rank) has no row twice.  The j-th free rank is j plus
    the taken ranks with fewer than j free ones before them.  Those are counted
    by blocks of ranks first, so even a reader of most books is never put in
    order as a whole.
    """
    most = readers.agg(F.max("need")).first()[0] or 1
    block = F.floor((F.col("rank") - 1) / RANKS)
    placed = taken.withColumn("block", block)
    sizes = placed.groupBy(USER, "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(USER).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(F.col("block") * RANKS - F.col("before") < most)
    within = F.row_number().over(Window.partitionBy(USER, "block").orderBy("rank"))
    free = placed.join(sizes, [USER, "block"]).select(USER, (F.col("rank") - F.col("before") - within).alias("free"))
    skipped = free.where(F.col("free") < most).groupBy(USER).agg(*[F.count_if(F.col("free") < j).alias(f"n{j}") for j in range(1, most + 1)])
    ranks = F.array(*[F.coalesce(F.col(f"n{j}"), F.lit(0)) + j for j in range(1, most + 1)]).cast("array<bigint>")
    rows = readers.where("need > 0").join(skipped, USER, "left").select(USER, "need", F.posexplode(ranks).alias("nth", "rank"))
    return rows.where("nth < need").select(USER, (F.col("nth") + 1).alias("nth"), "rank")


def fill_lists(lists: DataFrame, pairs: DataFrame, size: int = 10) -> DataFrame:
    """``size`` books for every reader of ``lists`` or ``pairs``, or all there are, none of them rated.

    The unrated books of the reader's list (reviewerID, recommendations) come
    first, in its order, then the most popular others.  Columns: reviewerID,
    position (from 1), productID and source (``model`` or ``popular``).
    ``lists`` has at most one row for each reader; its entries without a book
    are skipped, and a null list is empty.
    """
    root = new_run_dir(pairs.sparkSession, "reader_lists")
    rated = pairs.select(USER, F.col(ITEM).alias("productID"))
    listed = lists.select(USER, F.posexplode("recommendations").alias("at", "e")).select(USER, "at", "e.productID").where("productID is not null")
    place = F.row_number().over(Window.partitionBy(USER).orderBy("at"))
    unrated = listed.join(rated, [USER, "productID"], "left_anti").select(USER, "productID", place.alias("position"))
    model = write_parquet(unrated.where(F.col("position") <= size), f"{root}/from_lists")

    popular = books_by_popularity(pairs)
    n_listed = model.groupBy(USER).agg(F.count(F.lit(1)).alias("n"))
    everyone = lists.select(USER).unionByName(pairs.select(USER)).distinct()
    short = everyone.join(n_listed, USER, "left").select(USER, F.coalesce("n", F.lit(0)).alias("n"), (size - F.coalesce("n", F.lit(0))).alias("need"))
    short = write_parquet(short.where("need > 0"), f"{root}/short")
    taken = rated.unionByName(model.select(USER, "productID")).join(short.select(USER), USER, "left_semi").join(popular, "productID").select(USER, "rank")
    found = free_ranks(short.select(USER, "need"), taken).join(short.select(USER, "n"), USER).join(popular, "rank")
    added = found.select(USER, (F.col("n") + F.col("nth")).alias("position"), "productID", F.lit("popular").alias("source"))
    rows = model.withColumn("source", F.lit("model")).unionByName(added)
    return rows.select(USER, F.col("position").cast("int"), "productID", "source")


def publish(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a new table and let the catalog's view ``name`` show it instead of the previous one.

    Readers see the old rows or the new ones, never a part, and earlier tables
    keep their files.
    """
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    write_parquet(rows, path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)
