"""Made-up documents for the tests, with the odd rows that real corpora hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, start int, size int, part int, score string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def frame(spark, texts: list[str | None], sources: list[str | None] | None = None, first: int = 0):
    """A table of documents whose further columns clash with names used inside."""
    rows = [(first + i, text, None, sources[i] if sources else "s", len(text or ""), "k", 1, 2, 3, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, not ASCII, repeated rows, a very long text."""
    rng = random.Random(1)
    return [None, "", " \n\t ", "word", "Ünïcödé wörds ärè hére nöw", "same again", "same again", sentence(rng, 20_000), "a" * 5_000, "\x00 \x1f\x85　 end"]
