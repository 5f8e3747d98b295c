from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpus import frame, odd_texts, sentence


def test_unlabelled_documents_are_kept(spark):
    docs = frame(spark, [*odd_texts(), "123 !?"])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(3, 10))


def test_missing_labels_are_predicted(spark):
    rng = random.Random(6)
    scripts = {"aa": "abcdefgh", "cc": "абвгдежз"}
    rows = [(i, sentence(rng, 40, letters), lang if i % 3 else None, lang) for i in range(100) for lang, letters in scripts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.count() == 200 and kept.where("lang = source").count() >= 195


def test_repeated_and_missing_ids(spark):
    rng = random.Random(7)
    a, b, c, d = (sentence(rng, 50) for _ in range(4))
    secret = f'{a} password = "{"x1" * 10}"'  # made up for the test
    rows = [(1, secret), (1, secret), (2, b), (2, c), (None, d), (None, d), (3, None), (4, "few words")]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.without_secrets(spark, corpus_pipeline.one_of_each(spark, docs, ""), "").collect()
    assert sorted((r["text"] or "")[:40] for r in kept) == sorted(["", "few words", *[t[:40] for t in (a, b, c, d)]])
    assert len({r["doc_id"] for r in kept} - {None}) == len(kept) and {1, 2, 3, 4} < {r["doc_id"] for r in kept}
    assert [r["text"] for r in kept if r["doc_id"] == 1] == [f'{a} [assign]"']
    assert len(corpus_pipeline.without_secrets(spark, docs, "").collect()) == len(rows)


def test_all_stages_with_further_columns_of_any_name(spark, tmp_path):
    rng = random.Random(9)
    texts = [sentence(rng, 60) for _ in range(30)]
    secret = f'password = "{"x1" * 10}"'  # made up for the test
    rows = [(i, text, "aa" if i % 2 else None, f"s{i % 3}", len(text or "")) for i, text in enumerate([*texts, *texts[:5], f"{texts[0]} {secret}", None, "", "123"])]
    rows += rows[3:5]  # repeated ids
    names = ["lang_pred", "secrets", "_id", "_first", "_words", "_size", "lettered", "component_id", "key"]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.selectExpr("*", *[f"'{name}' as {name}" for name in names])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).persist()
        assert kept.columns == docs.columns and all(row[name] == name for row in kept.collect() for name in names)
    assert {r["doc_id"] for r in kept.collect()} <= set(range(30))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in kept.collect()}
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    assert all(a[1] + a[2] == b[1] for a, b in zip(places, places[1:]) if a[0] == b[0])
