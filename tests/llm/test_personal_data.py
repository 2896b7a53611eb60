"""What the trees that propose personal data learn from; rows are made up for the test."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shelfwise.llm import personal_data as P


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    seen = []

    class Trees(P.GBTClassifier):
        def fit(self, examples):
            seen.append(examples.count())
            return super().fit(examples)

    monkeypatch.setattr(P, "GBTClassifier", Trees)
    near = spark.range(30_000).select(
        F.col("id").alias("row"), F.lit(1).alias("start"), (F.col("id") % 3 > 0).cast("double").alias("label"),
        array_to_vector(F.array((F.col("id") % 6 > 0).cast("double"), F.lit(1.0))).alias("features"))
    P._accepted(near)
    assert seen == [near.where(F.pmod(F.xxhash64("row"), F.lit(2)) == 0).count()]
