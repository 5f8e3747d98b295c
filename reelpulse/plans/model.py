"""Sentiment-model jobs over ``labelled_posts`` and ``stop_words``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.functions.sentiment import polarity_rounded
from reelpulse.functions.text import preview
from reelpulse.operators import model as ml
from reelpulse.operators import posts as post_ops
from reelpulse.plans.posts import lexicon, lines, posts, scored_posts
from reelpulse.session import checkpoint_root, work_dir
from reelpulse.sinks import scored_csv
from reelpulse.sinks.models import load_model, store_model, stored_versions
from reelpulse.streaming.relay import score_lines
from reelpulse.tables import LABELLED_POSTS, STOP_WORDS, load_spread, load_table

def labelled(spark: SparkSession, tables: str) -> DataFrame:
    """The hand-labelled texts."""
    return load_spread(spark, tables, LABELLED_POSTS)


def labelled_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled rows that have text."""
    return labelled(spark, tables).where(F.col("text").isNotNull())


def stops(spark: SparkSession, tables: str) -> list[str]:
    """The stop-word list, read as a parameter of the model."""
    return ml.stop_word_list(load_table(spark, tables, STOP_WORDS))


def _files(table: DataFrame) -> list[str]:
    """Names, sizes and times of a table's files: they change when its rows do."""
    facts = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return sorted(str(tuple(fact)) for fact in facts.collect())


def model_store(spark: SparkSession, tables: str) -> str:
    """The store of models trained on the labelled posts of ``tables`` as they
    are now. It lies in the shared folder, so that other sessions find it."""
    files = [fact for table in (LABELLED_POSTS, STOP_WORDS) for fact in _files(load_table(spark, tables, table))]
    return f"{checkpoint_root(spark)}/reelpulse/models/sentiment-{sha256(' '.join(files).encode()).hexdigest()[:16]}"


def sentiment_model(spark: SparkSession, tables: str) -> PipelineModel:
    """The newest stored model for the labelled posts of ``tables``, for jobs
    that score with it. Only if none is stored yet, one is fitted and stored."""
    store = model_store(spark, tables)
    if not stored_versions(spark, store):
        store_model(spark, ml.fit_sentiment_model(labelled(spark, tables), stops(spark, tables)), store)
    return load_model(spark, store)


def tokenize_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased white-space tokens of each labelled text."""
    return ml.tokenize(labelled_texts(spark, tables)).select("text_id", "words")


def remove_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each labelled text without stop words."""
    return ml.remove_stop_words(labelled_texts(spark, tables), stops(spark, tables)).select("text_id", "filtered")


def hashed_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Term counts of each labelled text in 1,000 hashed buckets."""
    counts = ml.hashed_term_counts(labelled_texts(spark, tables), stops(spark, tables))
    return counts.select("text_id", F.col("bucket").cast("int").alias("bucket"), "tf")


def tfidf_features(spark: SparkSession, tables: str) -> DataFrame:
    """IDF-weighted term counts of each labelled text."""
    entries = ml.tfidf_entries(labelled_texts(spark, tables), stops(spark, tables))
    return entries.select("text_id", F.col("bucket").cast("int").alias("bucket"), "weight")


def fit_sentiment_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the model and store it for the scoring jobs, and return its
    predictions on the training rows."""
    model = ml.fit_sentiment_model(labelled(spark, tables), stops(spark, tables))
    store_model(spark, model, model_store(spark, tables))
    train = labelled(spark, tables).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    return ml.predict(train, model).select("text_id", "label", "prediction")


def sentiment_model_accuracy(spark: SparkSession, tables: str, test_every: int = 5) -> DataFrame:
    """Held-out accuracy: rows with ``text_id % test_every == 0`` are tested,
    the rest train the model (IDF included)."""
    rows = labelled(spark, tables).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    is_test = F.pmod(F.col("text_id"), F.lit(test_every)) == 0
    train, test = rows.where(~is_test), rows.where(is_test)
    model = ml.fit_sentiment_model(train, stops(spark, tables))
    scored = ml.predict(test, model)
    majority = train.groupBy("label").agg(F.count(F.lit(1)).alias("c")).orderBy(F.desc("c"), "label").limit(1)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == majority.select("label").scalar()).cast("double")).alias("majority_rate"),
    ).select(train.agg(F.count(F.lit(1))).scalar().alias("n_train"), "n_test", "accuracy", "majority_rate")


def tune_sentiment_model(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Choose the model's L2 weight by cross-validation, and store the model
    that it gives on all rows, apart from those of ``fit_sentiment_model``."""
    rows, words = labelled(spark, tables), stops(spark, tables)
    found = ml.cross_validate(rows, words)
    right = {reg_param: sum(correct for other, _, _, correct in found if other == reg_param) for reg_param, *_ in found}
    chosen = max(right, key=lambda reg_param: (right[reg_param], reg_param))
    store_model(spark, ml.fit_sentiment_model(rows.where("label in (0, 1, 2)"), words, reg_param=chosen), store or f"{model_store(spark, tables)}-tuned")
    return spark.createDataFrame([(*row, row[0] == chosen) for row in found], "reg_param double, fold int, n_test bigint, n_correct bigint, chosen boolean")


def compare_sentiment_scorers(spark: SparkSession, tables: str, test_every: int = 5) -> DataFrame:
    """How often the lexicon and the model give each label, and how often they
    are right, on held-out rows (``text_id % test_every == 0``).

    One pass over the test rows; six rows come out, whatever labels occur.
    """
    rows = labelled(spark, tables).where(F.col("text").isNotNull() & F.col("label").isin(0, 1, 2))
    is_test = F.pmod(F.col("text_id"), F.lit(test_every)) == 0
    model = ml.fit_sentiment_model(rows.where(~is_test), stops(spark, tables))
    scored = ml.predict(post_ops.with_lexicon_score(rows.where(is_test), lexicon(spark, tables)), model)
    counts = [
        F.struct(
            F.lit(scorer).alias("scorer"), F.lit(name).alias("label"),
            F.count_if(F.col("label") == number).alias("n_true"),
            F.count_if(F.col(given) == name).alias("n_predicted"),
            F.count_if((F.col("label") == number) & (F.col(given) == name)).alias("n_correct"),
        )
        for scorer, given in (("lexicon", "sentiment_tb"), ("model", "sentiment_ml"))
        for number, name in enumerate(ml.CLASS_NAMES)
    ]
    return scored.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def predict_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Model label of every post."""
    return ml.predict(posts(spark, tables), sentiment_model(spark, tables)).select(
        "post_id", "arrived_at", "sentiment_ml"
    )


def model_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per model label, largest first."""
    return post_ops.label_counts(predict_sentiment(spark, tables), "sentiment_ml")


def sentiment_label_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per pair of lexicon and model labels."""
    both = ml.predict(scored_posts(spark, tables), sentiment_model(spark, tables))
    return both.groupBy("sentiment_tb", "sentiment_ml").agg(F.count(F.lit(1)).alias("n"))


def score_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Scored posts as in the results log: preview, both labels, rounded polarity, time."""
    both = ml.predict(scored_posts(spark, tables), sentiment_model(spark, tables))
    return both.select(
        "post_id", "arrived_at", preview("text").alias("text"), "sentiment_tb", "sentiment_ml",
        polarity_rounded("lex_score.s", "lex_score.h").alias("polarity"),
        F.col("created_at").alias("timestamp"),
    )


def write_scored_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Score the relay lines, save them as CSV with a header, read it back."""
    scored = score_lines(lines(spark, tables), lexicon(spark, tables), sentiment_model(spark, tables))
    folder = f"{work_dir(spark, 'scored-csv')}/results"
    if not scored_csv.write_scored_csv(scored, folder):
        return spark.createDataFrame([], scored_csv.SCORED_SCHEMA)
    return scored_csv.read_scored_csv(spark, folder)
