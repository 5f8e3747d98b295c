"""The TF-IDF sentiment model: features, formula checks and held-out accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import model as ml
from reelpulse.plans import model as plans

STOPS = ["the", "is", "not", "no", "very", "a"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(1, "The cat IS  happy\t"), (2, ""), (3, "  "), (4, "good!  not good"), (5, "a b c")]
    return spark.createDataFrame(rows, "text_id bigint, text string")


def test_tokenize_keeps_inner_empties_and_drops_trailing(texts):
    got = {r.text_id: r.words for r in ml.tokenize(texts).collect()}
    assert got == {1: ["the", "cat", "is", "", "happy"], 2: [""], 3: [], 4: ["good!", "", "not", "good"],
                   5: ["a b", "c"]}


def test_stop_words_ignore_case(texts):
    got = {r.text_id: r.filtered for r in ml.remove_stop_words(texts, STOPS).collect()}
    assert got[1] == ["cat", "", "happy"] and got[4] == ["good!", "", "good"]


def test_term_counts_sum_to_term_count(texts):
    tf = ml.hashed_term_counts(texts, STOPS)
    sums = {r.text_id: r.total for r in tf.groupBy("text_id").agg(F.sum("tf").alias("total")).collect()}
    terms = {r.text_id: len(r.filtered) for r in ml.remove_stop_words(texts, STOPS).collect()}
    assert sums == {k: float(v) for k, v in terms.items() if v}
    assert tf.where((F.col("bucket") < 0) | (F.col("bucket") >= 1000)).count() == 0


def test_idf_formula(spark):
    df = spark.createDataFrame([(1, "apple pie"), (2, "apple tart"), (3, "apple")], "text_id bigint, text string")
    w = ml.tfidf_entries(df, [])
    tf = ml.hashed_term_counts(df, [])
    joined = w.join(tf, ["text_id", "bucket"])
    buckets_df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df")).collect()
    dfs = {r.bucket: r.df for r in buckets_df}
    for r in joined.collect():
        assert r.weight == pytest.approx(r.tf * math.log((3 + 1) / (dfs[r.bucket] + 1)))
    # the bucket of "apple" is in every text and weighs 0
    assert any(r.weight == 0 for r in joined.collect())


def test_held_out_accuracy_beats_majority(spark, sf001):
    r = plans.sentiment_model_accuracy(spark, sf001).first()
    assert r.n_test > 0 and r.n_train > r.n_test
    assert r.accuracy > r.majority_rate


def test_predictions_depend_on_text_only(spark, sf001):
    model = plans.sentiment_model(spark, sf001)
    df = spark.createDataFrame([(1, "the show was great"), (2, "the show was great"), (3, "awful delay")],
                               "id int, text string")
    got = {r.id: r.sentiment_ml for r in ml.predict(df, model).collect()}
    assert got[1] == got[2]
    assert set(got.values()) <= {"Négatif", "Positif", "Neutre", "Inconnu"}


def test_class_names(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,)], "p double")
    got = [r.n for r in df.select(ml.class_name(F.col("p")).alias("n")).collect()]
    assert got == ["Négatif", "Positif", "Neutre", "Inconnu"]


def test_model_labels_agree_with_lexicon_counts(spark, sf001):
    from reelpulse.plans import posts

    agreement = plans.sentiment_label_agreement(spark, sf001)
    by_tb = {r.sentiment_tb: r.n for r in agreement.groupBy("sentiment_tb").agg(F.sum("n").alias("n")).collect()}
    lex = {r.sentiment: r.n for r in posts.lexicon_distribution(spark, sf001).collect()}
    assert by_tb == lex
    dist = plans.model_distribution(spark, sf001).collect()
    assert sum(r.n for r in dist) == sum(lex.values())


def test_training_predictions_beat_majority(spark, sf001):
    fitted = plans.fit_sentiment_model(spark, sf001)
    stats = fitted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    top = fitted.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / fitted.count()
    assert stats.acc > top


def test_weights_equal_the_model_idf_stage(spark, sf0001):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    texts = plans.labelled_texts(spark, sf0001)
    stops = plans.stops(spark, sf0001)
    fitted = Pipeline(stages=ml.feature_stages(stops)).fit(texts)
    dense = {r.text_id: r.w for r in fitted.transform(texts).select("text_id", vector_to_array("features").alias("w")).collect()}
    entries = ml.tfidf_entries(texts, stops).collect()
    assert entries
    for r in entries:
        assert r.weight == dense[r.text_id][r.bucket]
    nonzero = sum(1 for w in dense.values() for x in w if x != 0)
    assert nonzero == sum(1 for r in entries if r.weight != 0)


def test_scorers_are_compared_on_the_same_held_out_rows(spark, sf001):
    rows = plans.compare_sentiment_scorers(spark, sf001).collect()
    test = plans.labelled_texts(spark, sf001).where("label in (0, 1, 2) and text_id % 5 = 0")
    true = {ml.CLASS_NAMES[r["label"]]: r["count"] for r in test.groupBy("label").count().collect()}
    assert len(rows) == 6
    for scorer in ("lexicon", "model"):
        own = [r for r in rows if r.scorer == scorer]
        assert {r.label: r.n_true for r in own} == true
        assert sum(r.n_predicted for r in own) == sum(true.values())
        assert all(r.n_correct <= min(r.n_true, r.n_predicted) for r in own)
    assert sum(r.n_correct for r in rows if r.scorer == "model") > max(true.values())
