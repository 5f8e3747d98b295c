"""Names and schemas of the input tables, and a loader that takes the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_TITLES = "catalog_titles"
FEED_POSTS = "feed_posts"
FEED_LINES = "feed_lines"
LABELLED_POSTS = "labelled_posts"
SENTIMENT_LEXICON = "sentiment_lexicon"
STOP_WORDS = "stop_words"

CATALOG_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]
CATALOG_SCHEMA = ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS)
FEED_LINES_SCHEMA = "line_id bigint, arrived_at timestamp, value string"
FEED_POSTS_SCHEMA = (
    "post_id string, author_id bigint, text string, created_at timestamp, "
    "lang string, is_retweet boolean, arrived_at timestamp"
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster's cores when it arrives in fewer
    partitions than there are cores (a few small files), so that per-row
    work such as parsing and scoring runs in parallel.

    Inputs already split at least that finely (every large table) are
    returned unchanged, without a shuffle; streams are left as they are.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the input as it is
        return df
    return df if partitions >= cores else df.repartition(cores)


def load_spread(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``load_table`` followed by ``spread``."""
    return spread(load_table(spark, base_dir, name))
