"""Ranked search against a plain statement of the scores."""

import math
import random
import re
from collections import Counter

import pytest

from tierline.llm import ranking
from tierline.sources.tables import read_source

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k=10):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total = sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = set()
    for item, text in items:
        wanted = Counter(plain_terms(text))
        scores = []
        for i, c, n in counts:
            m = 25 + 75 * n * len(counts) // total
            s = sum(q * math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
                    * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in wanted.items() if t in c)
            scores.append((-s, i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return out


def rows(df):
    assert df.columns == ["item_id", "rank", "doc_id", "score"]
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("owners", [1, 4])
def test_odd_rows(spark, monkeypatch, owners):
    rng = random.Random(3)
    words = ["The", "the", "x1", "Éa", "éa", "日本", "a-b", "rare", "of", "\x7f", "É"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(200)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, "the " * 3000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(9)] + [(20, None), (21, "unseen"), (22, "rare rare rare")]
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 17)
    monkeypatch.setattr(ranking, "BUNDLE", 4)
    monkeypatch.setattr(ranking, "ROUND_TERMS", 60)
    documents = spark.createDataFrame([(*d, 1, "s") for d in docs] + [(None, "the rare", 1, "s")],
                                      "doc_id long, text string, score int, item string")
    searched = spark.createDataFrame([(*i, 0) for i in [*items, items[0], (None, "the")]],
                                     "item_id long, text string, doc_id int")
    assert rows(ranking.rank_documents(documents, searched, owners=owners)) == brute_force(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a text", 1)], none.schema)
    for docs, items in ((none, some), (some, none), (none, none)):
        assert not rows(ranking.rank_documents(docs, items))


def test_table(spark, data_dir):
    docs, items = (read_source(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "benchmark"))
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert rows(ranking.rank_documents(docs, items)) == want
