"""Documents ranked for search texts by the rare terms they share.

Documents are cut into blocks, and each term has an owner.  Bundles of search
texts visit the owners one after another, once for every block, and carry the
scores that the block's documents have so far.  An owner adds what its terms
contribute; after the last one, the best documents of the block are known.
Owners of rare terms come first, so that few documents have a score to carry
until the last steps.  All scores are whole numbers and nothing is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.squeezed import squeeze, unsqueeze
from tierline.llm.store import written
from tierline.session import ship_package

#: Documents and postings after which a block ends; search texts in a bundle.
BLOCK_DOCS, BLOCK_POSTINGS, BUNDLE = 8192, 4_000_000, 256
#: Distinct terms of search texts, counted once a text, that are handled at once.
ROUND_TERMS = 1_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
               for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z lower-cased."""
    return (text or "").encode().translate(_LOWER).split()


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(i, *pair) for i, text in zip(batch.iloc[:, 0], batch.iloc[:, 1])
                for pair in pd.Series(terms_of(text), dtype=object).value_counts().items()]
        yield pd.DataFrame(rows, columns=["item", "term", "n"])


def _postings(codes: dict[bytes, int]):
    """One row a block: its documents, their lengths, and (term, document, times) by term."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, made = TaskContext.get().partitionId() << 32, 0
        ids, lengths, found, size = [], [], [], 0

        def block():
            terms, times = map(np.concatenate, zip(*found))
            docs = np.repeat(np.arange(len(ids), dtype=np.uint32), [len(t) for t, _ in found])
            order = np.argsort(terms, kind="stable")
            return pd.DataFrame([{
                "block": base + made, "ids": squeeze(np.array(ids, np.int64)),
                "lengths": squeeze(np.array(lengths, np.int64)),
                "postings": squeeze(np.concatenate([terms[order], docs[order], times[order]])),
                "with_terms": int(np.count_nonzero(lengths)), "terms": sum(lengths)}])

        for batch in batches:
            for doc_id, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                words = terms_of(text)
                known = np.fromiter(map(codes.get, words, repeat(-1)), np.int64, len(words))
                terms, times = np.unique(known[known >= 0], return_counts=True)
                ids.append(doc_id)
                lengths.append(len(words))
                found.append((terms.astype(np.uint32), times.astype(np.uint32)))
                size += len(terms)
                if len(ids) >= BLOCK_DOCS or size >= BLOCK_POSTINGS:
                    yield block()
                    made += 1
                    ids, lengths, found, size = [], [], [], 0
        if ids:
            yield block()
    return run


def _documents_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for raw in batch["postings"]:
            terms, n = np.unique(np.split(unsqueeze(raw, np.uint32), 3)[0], return_counts=True)
            yield pd.DataFrame({"term": terms.astype(np.int64), "docs": n})


def _owned(owner_of: np.ndarray, owner: int, n_docs: int, n_terms: int):
    """The postings of one owner's terms, with what a weight of 1 contributes to each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, ids, lengths, raw in batch.itertuples(index=False, name=None):
                terms, docs, times = np.split(unsqueeze(raw, np.uint32), 3)
                own = owner_of[terms] == owner
                terms, docs, times = terms[own], docs[own], times[own].astype(np.int64)
                length = 25 + 75 * unsqueeze(lengths, np.int64)[docs] * n_docs // max(n_terms, 1)
                gain = 1_000_000_000 * times // (1000 * times + 8 * length)
                yield pd.DataFrame([(block, ids, squeeze(
                    np.concatenate([terms, docs, gain.astype(np.uint32)])))], columns=["block", "ids", "postings"])
    return run


def _visit(last: bool, k: int):
    """Add one owner's contributions to a bundle's scores of a block's documents."""
    def run(bundle: pd.DataFrame, owned: pd.DataFrame) -> pd.DataFrame:
        row, ids = bundle.iloc[0], unsqueeze(owned["ids"].iat[0], np.int64)
        items = unsqueeze(row["items"], np.int64)
        term, item, weight = np.split(unsqueeze(row["weights"], np.int64), 3)
        scores = np.zeros((len(items), len(ids)), np.int64)
        if row["places"] is not None:
            scores.ravel()[np.cumsum(unsqueeze(row["places"], np.int64))] = unsqueeze(row["scores"], np.int64)
        terms, docs, gain = np.split(unsqueeze(owned["postings"].iat[0], np.uint32), 3)
        starts = np.flatnonzero(np.diff(terms, prepend=np.uint32(2**32 - 1)))
        ends = np.append(starts[1:], len(terms))
        first, end = np.searchsorted(term, terms[starts]), np.searchsorted(term, terms[starts], "right")
        for a, b, i, j in zip(starts, ends, first, end):
            scores[item[i:j, None], docs[a:b]] += weight[i:j, None] * gain[a:b].astype(np.int64)
        if last:
            return _best(scores, items, ids, k)
        places = np.flatnonzero(scores)
        row = row.to_dict() | {"places": squeeze(np.diff(places, prepend=0)),
                               "scores": squeeze(scores.ravel()[places])}
        return pd.DataFrame([row])
    return run


def _best(scores: np.ndarray, items: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each item's ``k`` highest scores above 0, equal ones by smaller id."""
    out = []
    for item, row in zip(items, scores):
        least = max(1, np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else 1)
        at = np.flatnonzero(row >= least)
        at = at[np.lexsort((ids[at], -row[at]))[:k]]
        out.append(pd.DataFrame({"item": item, "doc": ids[at], "score": row[at]}))
    return pd.concat(out, ignore_index=True)


def _owners(docs_with: np.ndarray, owners: int) -> np.ndarray:
    """The owner of each term: rare terms first, each owner with four times the postings of the one before."""
    order = np.argsort(docs_with, kind="stable")
    share = np.cumsum(docs_with[order]) / max(docs_with.sum(), 1)
    out = np.empty(len(order), np.int64)
    out[order] = np.searchsorted([0.25 ** n for n in range(owners - 1, 0, -1)], share)
    return out


def _rank_round(docs: DataFrame, pairs: list, k: int, owners: int) -> DataFrame:
    spark = docs.sparkSession
    codes = {t: i for i, t in enumerate(sorted({bytes(r.term) for r in pairs}))}
    blocks = written(docs.mapInPandas(_postings(codes), (
        "block long, ids binary, lengths binary, postings binary, with_terms long, terms long")), "postings")
    n_docs, n_terms = blocks.agg(F.coalesce(F.sum("with_terms"), F.lit(0)),
                                 F.coalesce(F.sum("terms"), F.lit(0))).first()
    docs_with = np.zeros(len(codes), np.int64)
    for r in (blocks.select("postings").mapInPandas(_documents_with, "term long, docs long")
              .groupBy("term").agg(F.sum("docs").alias("docs")).collect()):
        docs_with[r.term] = r.docs
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in docs_with.tolist()]

    items = sorted({r.item for r in pairs})
    place = {item: at for at, item in enumerate(items)}
    parts = [[] for _ in range(0, len(items), BUNDLE)]
    for r in pairs:
        code = codes[bytes(r.term)]
        parts[place[r.item] // BUNDLE].append((code, place[r.item] % BUNDLE, weight[code] * r.n))
    bundles = spark.createDataFrame([
        (b, bytearray(squeeze(np.array(items[b * BUNDLE:(b + 1) * BUNDLE], np.int64))),
         bytearray(squeeze(np.array(sorted(part), np.int64).T.ravel()))) for b, part in enumerate(parts)],
        "bundle int, items binary, weights binary")
    every = F.explode(F.sequence(F.lit(0), F.lit(len(parts) - 1)))
    state = (blocks.select("block", every.alias("bundle")).join(bundles, "bundle")
             .withColumn("places", F.lit(None).cast("binary")).withColumn("scores", F.lit(None).cast("binary")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)
    owner_of = _owners(docs_with, owners)
    for owner in range(owners):
        last = owner == owners - 1
        owned = (blocks.select("block", "ids", "lengths", "postings")
                 .mapInPandas(_owned(owner_of, owner, n_docs, n_terms), "block long, ids binary, postings binary")
                 .withColumn("bundle", every))
        state = (state.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
                 .applyInPandas(_visit(last, k), "item long, doc long, score long" if last else schema))
    return state


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, owners: int = 3) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every search text (item_id, text).

    N documents have a term; a term that df of them hold weighs
    floor(1000 ln((2N + 2) / (2df + 1))).  A document in which it stands tf
    times gains that weight times 10^9 tf div (1000 tf + 8m), where m is 25
    plus 75 times the document's length in terms over the mean length, once
    for every time the search text has the term.  Returns item_id, rank from
    1, doc_id and score, best first and equal scores by smaller id; documents
    without a shared term of positive weight are never returned.

    Texts of search items that share an id are taken as one, equal ones once;
    rows that share a doc_id are ranked each.  Rows without an id take no
    part, null texts have no terms, and other columns are ignored.  Search
    terms are held on the driver, ``ROUND_TERMS`` at a time; more take more
    rounds over the documents.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    pairs = written(items.select("item_id", "text").where(F.col("item_id").isNotNull()).distinct()
                    .mapInPandas(_item_terms, "item long, term binary, n long")
                    .groupBy("item", "term").agg(F.sum("n").alias("n")), "search-terms")
    rounds = -(-pairs.count() // ROUND_TERMS)
    best = docs.sparkSession.createDataFrame([], "item long, doc long, score long")
    for r in range(rounds):
        own = pairs.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == r).collect()
        if own:
            best = best.union(_rank_round(docs, own, k, owners))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score"))
