"""shelfwise: recommender analytics on Spark DataFrames.

The library turns raw book-review data into rating tables, reproducible
train/test splits, factor (ALS), user-neighbourhood and latent item-similarity
models, top-k recommendation lists, and rating and ranking metrics.  Every
step is a DataFrame transformation on the caller's SparkSession:

* ``sources``   - reading and writing the review, rating and list tables
* ``functions`` - reusable column expressions (hash buckets, dates, JSON checks)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - named jobs that read a folder of tables and return a result
* ``streaming`` - Structured Streaming ingestion of arriving review lines
"""

__version__ = "0.1.0"
