"""reelpulse: catalog analytics and short-post sentiment on Spark.

Two families of jobs live here:

* catalog jobs that load a streaming-media catalog export, clean it and
  report counts by genre, country, type and year plus running times;
* post jobs that score short posts with a sentiment lexicon and a TF-IDF
  logistic-regression model, count keywords, and keep windowed timelines,
  in batch and as Structured Streaming queries.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
