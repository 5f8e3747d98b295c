"""The TF-IDF logistic-regression sentiment model, built from Spark ML stages.

Features: the text lower-cased and split at each ASCII white-space character
(``Tokenizer``), stop words removed ignoring case, term counts in 1,000
hashed buckets (MurmurHash3, seed 42), weighted by ``ln((N + 1) / (df + 1))``.
The classifier is a three-class logistic regression. Class 0 reads
``Négatif``, 1 ``Positif``, 2 ``Neutre``, anything else ``Inconnu``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, functions as F

NUM_FEATURES = 1000
MAX_STOP_WORDS = 50_000
REG_PARAMS = (0.001, 0.01, 0.1)
CLASS_NAMES = ["Négatif", "Positif", "Neutre"]
UNKNOWN_CLASS = "Inconnu"
_STAGE_COLUMNS = ["words", "filtered", "raw_features", "features", "rawPrediction", "probability", "prediction"]


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The words, which are a parameter of the model's remover stage."""
    words = [r[0] for r in stop_words.select(column).where(F.col(column).isNotNull()).limit(MAX_STOP_WORDS + 1).collect()]
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"a stop-word list holds at most {MAX_STOP_WORDS} words")
    return words


def tokenizer(text: str = "text") -> Tokenizer:
    return Tokenizer(inputCol=text, outputCol="words")


def stop_word_remover(stops: list[str]) -> StopWordsRemover:
    return StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=stops, caseSensitive=False)


def hashing(num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol="filtered", outputCol="raw_features", numFeatures=num_features)


def feature_stages(stops: list[str], text: str = "text", num_features: int = NUM_FEATURES) -> list:
    return [tokenizer(text), stop_word_remover(stops), hashing(num_features),
            IDF(inputCol="raw_features", outputCol="features")]


def tokenize(texts: DataFrame, text: str = "text") -> DataFrame:
    return tokenizer(text).transform(texts)


def remove_stop_words(texts: DataFrame, stops: list[str], text: str = "text") -> DataFrame:
    return stop_word_remover(stops).transform(tokenize(texts, text))


def hashed_term_counts(texts: DataFrame, stops: list[str], key: str = "text_id", text: str = "text",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """``(key, bucket, tf)`` for every bucket holding at least one term, read
    from the entries of the model's sparse term vectors."""
    vectors = hashing(num_features).transform(remove_stop_words(texts, stops, text))
    entries = vectors.select(key, F.unwrap_udt("raw_features").alias("v"))
    entries = entries.select(key, F.explode(F.arrays_zip("v.indices", "v.values")).alias("e"))
    return entries.select(key, F.col("e.indices").alias("bucket"), F.col("e.values").alias("tf")).where("tf > 0")


def tfidf_entries(texts: DataFrame, stops: list[str], key: str = "text_id", text: str = "text",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """``(key, bucket, weight)``: term counts weighted by
    ``ln((N + 1) / (df + 1))``, the model's IDF stage, where ``N`` counts the
    texts and ``df`` the texts with the bucket; a bucket present in every
    text weighs 0."""
    counts = hashed_term_counts(texts, stops, key, text, num_features)
    n_texts = texts.agg(F.count(F.lit(1)).cast("double")).scalar()
    doc_freq = counts.groupBy("bucket").agg(F.count(F.lit(1)).cast("double").alias("df"))
    idf = F.log((n_texts + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return counts.join(doc_freq, "bucket").select(key, "bucket", (F.col("tf") * idf).alias("weight"))


def fit_sentiment_model(labelled: DataFrame, stops: list[str], text: str = "text", label: str = "label",
                        max_iter: int = 20, reg_param: float = 0.01,
                        num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit features and a multinomial logistic regression on labelled rows."""
    train = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("double").alias("label")
    )
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=feature_stages(stops, "text", num_features) + [classifier]).fit(train)


def cross_validate(labelled: DataFrame, stops: list[str], key: str = "text_id", folds: int = 5,
                   reg_params: tuple[float, ...] = REG_PARAMS) -> list[tuple[float, int, int, int]]:
    """``(L2 weight, fold, rows, rows predicted as labelled)`` for each setting
    and fold. A row's fold is its key modulo ``folds``. Terms are counted once;
    their weights and the classifier are fitted on the other folds only. The
    folds are fitted side by side, as each fit is a row of short jobs."""
    rows = labelled.where("text is not null and label in (0, 1, 2)")
    counts = hashing().transform(remove_stop_words(rows, stops)).select(
        F.pmod(key, F.lit(folds)).alias("fold"), F.col("label").cast("double").alias("label"), "raw_features").persist()

    def fitted(fold: int) -> list[tuple[float, int, int, int]]:
        found = []
        train, test = counts.where(F.col("fold") != fold), counts.where(F.col("fold") == fold)
        weights = IDF(inputCol="raw_features", outputCol="features").fit(train)
        train, test = weights.transform(train).persist(), weights.transform(test).persist()
        for reg_param in reg_params:
            classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=reg_param).fit(train)
            right = F.count_if(F.col("prediction") == F.col("label"))
            found.append((reg_param, fold, *classifier.transform(test).agg(F.count(F.lit(1)), right).first()))
        train.unpersist()
        test.unpersist()
        return found

    with ThreadPoolExecutor(folds) as pool:
        found = [row for rows in pool.map(fitted, range(folds)) for row in rows]
    counts.unpersist()
    return found


def class_name(prediction: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for i, name in enumerate(CLASS_NAMES):
        expr = expr.when(prediction == float(i), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_CLASS))


def predict(df: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Add ``prediction`` (0, 1, 2) and ``sentiment_ml`` from the model.

    One ``transform`` scores the whole DataFrame, batch or stream; rows
    must have non-NULL text.
    """
    renamed = df if text == "text" else df.withColumn("text", F.col(text))
    original = [c for c in df.columns if c not in _STAGE_COLUMNS]
    out = model.transform(renamed)
    return out.select(
        *original, F.col("prediction").cast("int").alias("prediction"),
        class_name(F.col("prediction")).alias("sentiment_ml"),
    )
