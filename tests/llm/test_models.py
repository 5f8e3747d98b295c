from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelpulse.llm import language_id, quality_classifier
from tests.llm.corpus import frame, odd_texts, sentence

SCRIPTS = {"aa": "abcdefgh", "bb": "efghijklmn", "cc": "абвгдежз"}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    texts = [(name, sentence(rng, rng.randint(5, 120), letters)) for _ in range(150) for name, letters in SCRIPTS.items()]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts)], "doc_id bigint, text string, lang string")
    net = language_id.learn(docs, F.col("doc_id") % 4 != 0)
    found = language_id.identify(docs, net).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 4 = 0")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    assert found.where("score < 0 or score > 1").isEmpty()

    odd = language_id.identify(frame(spark, [*odd_texts(), "123 !?"]), net).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True] * 3 + [False] * 7 + [True]
    assert language_id.identify(docs.limit(0), net).isEmpty()
    assert language_id.learn(docs.limit(0), F.lit(True)) is None
    assert language_id.identify(docs, None).where("lang_pred <> 'und'").isEmpty()


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(20, 200)) for _ in range(600)]
    texts = [text if i % 2 else " ".join(w + rng.choice(["&&&", "***"]) for w in text.split()) for i, text in enumerate(texts)]
    docs = frame(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = quality_classifier.learn(docs, labels, F.col("doc_id") % 3 != 0)
    found = quality_classifier.score(docs, model).where("doc_id % 3 = 0")
    assert found.where("(score >= 0.5) = (doc_id % 2 = 1)").count() >= 0.97 * found.count()

    odd = quality_classifier.score(frame(spark, odd_texts()), model)
    assert odd.where("score between 0 and 1").count() == len(odd_texts())
    assert quality_classifier.score(docs.limit(0), model).isEmpty()
    assert quality_classifier.learn(docs, labels.limit(0), F.lit(True)) is None
    assert quality_classifier.learn(docs, labels.where("quality = 1"), F.lit(True)) is None
