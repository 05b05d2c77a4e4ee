"""Byte-pair ids against the library that defines them, and back to the texts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tierline.llm import byte_pairs
from tierline.sources.tables import read_source


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.read_tokens(os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(tokens):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens)}).encode_ordinary


def check(docs, tokens, plain):
    rows = byte_pairs.decode(byte_pairs.encode(docs, tokens), tokens).collect()
    want = sorted((str(r.doc_id), r.text or "") for r in docs.select("doc_id", "text").collect())
    got = sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in rows)
    assert got == want
    by_text = {bytes(r.decoded).decode(): np.frombuffer(r.ids, "<u4").tolist() for r in rows}
    assert all(ids == plain(text) for text, ids in by_text.items())


def test_odd_texts(spark, tokens, plain, monkeypatch):
    rng = random.Random(1)
    signs = ["a", "Z", "é", "ß", "日", "😀", "́", "7", "½", "'s", "'", " ", "  ", "\n", "\t", "\x85", "　", "-", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "\n\n\nword", "x" * 50_000, " " * 5000, "many words " * 20_000] + texts[:9]
    rows = [(i % 290, t, "made up", b"") for i, t in enumerate(texts)] + [(None, "no id", "x", b"")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block binary").repartition(5)
    check(docs.checkpoint(), tokens, plain)
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARS", 2000)
    check(docs.checkpoint(), tokens, plain)


def test_no_documents(spark, tokens):
    docs = spark.createDataFrame([], "doc_id long, text string")
    out = byte_pairs.decode(byte_pairs.encode(docs, tokens), tokens)
    assert out.columns == ["doc_id", "ids", "decoded"] and not out.count()


def test_table(spark, data_dir, tokens, plain):
    check(read_source(spark, f"{data_dir}/sf0.01", "documents"), tokens, plain)
