from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelpulse.llm import token_files
from reelpulse.llm.token_files import Encoder, read_tokens, write_and_read_tokens, write_tokens
from tests.llm.corpus import frame, odd_texts, sentence

PATHS = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def blocks(texts):
    data = [text.encode() for text in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


@pytest.mark.parametrize("name", PATHS)
def test_pieces_give_the_ids_of_whole_texts(name):
    rng, tokenizer = random.Random(3), Tokenizer.from_file(PATHS[name])
    signs = [" ", "  ", "\n", "\t", " ", "　", " ", "\u0085", "it's", "'", ",", ".", "!?", "a", "Bc", "é", "漢字", "12", "<|endoftext|>", "|", "\x1f", "😀"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000)] + ["", " ", "the the the"]
    ids, edges = Encoder(PATHS[name]).encode(*blocks(texts))
    for text, a, b in zip(texts, edges, edges[1:]):
        assert ids[a:b].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_pieces_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(token_files, "hashed", lambda data, starts, ends: (ends - starts).astype(np.uint64) % np.uint64(3))
    texts, tokenizer = ["one two six ten", "a bb ccc"], Tokenizer.from_file(PATHS["byte_bpe_50k.json"])
    ids, edges = Encoder(PATHS["byte_bpe_50k.json"]).encode(*blocks(texts))
    assert [ids[a:b - 1].tolist() for a, b in zip(edges, edges[1:])] == [tokenizer.encode(text).ids for text in texts]


def test_files_hold_every_document_in_order(spark, tmp_path):
    rng = random.Random(4)
    texts = odd_texts() + [sentence(rng, rng.randint(0, 300)) for _ in range(200)]
    docs = frame(spark, texts).repartition(5)
    docs = docs.union(docs.where("doc_id in (3, 20)"))  # two repeated rows
    write_tokens(docs, PATHS["byte_bpe_50k.json"], str(tmp_path / "tokens"))
    got = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(PATHS["byte_bpe_50k.json"]), 0
    assert [r["doc_id"] for r in got] == sorted([*range(len(texts)), 3, 20])
    for r in got:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r["start"] == start and bytes(r["ids"]) == ids.tobytes()
        start += len(ids)
    flat = b"".join(open(path, "rb").read() for path in sorted((tmp_path / "tokens").glob("*.tokens")))
    assert np.frombuffer(flat, "<u2").astype("<u4").tobytes() == b"".join(bytes(r["ids"]) for r in got)


def test_empty_table_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([("b", "x y"), (None, "z"), ("a", None)], "doc_id string, text string")
    write_tokens(docs.where("false"), PATHS["byte_bpe_50k.json"], str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
    write_tokens(docs, PATHS["byte_bpe_50k.json"], f"file:{tmp_path}/few")
    assert [r["doc_id"] for r in read_tokens(spark, f"file:{tmp_path}/few", "string").orderBy("start").collect()] == [None, "a", "b"]


def test_listing_of_the_documents_table(spark, sf0001):
    got = write_and_read_tokens(spark, sf0001).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(PATHS["byte_bpe_50k.json"]), 0
    for r, (doc_id, text) in zip(got, sorted(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
