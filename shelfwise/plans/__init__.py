"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per
name (``reviews.parquet``, ``review_lines.parquet``, ...).  Where a job has a
plain-SQL statement of its result, the module keeps it beside the job as a
``*_SQL`` constant over views named like the tables; tests run it in DuckDB
and compare.
"""
