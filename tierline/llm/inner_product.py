"""Exact search for the largest inner products, longest vectors first.

Candidates are cut into blocks by descending length.  A query's best scores
in the first block give a bound that later blocks must beat: a block whose
longest vector cannot reach it (Cauchy-Schwarz) is never sent to the query.
Inside a block, vectors turned to the axes of an SVD hold most of their
length in the first few components; the sum over those plus the product of
the remaining lengths bounds the whole score, and only vectors that can
still enter the result are scored in full (Li et al., "FEXIPRO").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.store import map_groups, written
from tierline.llm.vectors import pack, unpack, usable
from tierline.session import ship_package


def _whole_numbers(scale: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[[usable(v) for v in b["embedding"]]]
            v = [np.floor(scale * np.asarray(x, np.float64)) for x in b["embedding"]]
            yield pd.DataFrame({"vec_id": b["vec_id"], "vector": [x.tobytes() for x in v],
                                "length": [float(np.linalg.norm(x)) for x in v],
                                "is_query": b["is_query"]})
    return run


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((0, 0))
    for b in batches:
        x = unpack(b["vector"], np.float64)
        grow = max(0, x.shape[1] - len(total))
        total = np.pad(total, (0, grow))
        total[:x.shape[1], :x.shape[1]] += x.T @ x
    i, j = np.indices(total.shape)
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})


def _axes(rows: DataFrame) -> np.ndarray:
    """Right singular vectors of all rows, from sums as large as the dimension squared."""
    sums = rows.mapInPandas(_moments, "i int, j int, x double").groupBy("i", "j").agg(
        F.sum("x").alias("x")).toPandas()
    size = int(sums["i"].max()) + 1 if len(sums) else 1
    m = np.zeros((size, size))
    m[sums["i"], sums["j"]] = sums["x"]
    return np.linalg.eigh(m)[1][:, ::-1]


def _search(axes: np.ndarray, k: int, head: int, step: int = 256):
    """Best candidates of one block for one block of queries."""
    def widen(x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, len(axes) - x.shape[1])))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        q = group[group["query_part"]]
        c = group[~group["query_part"]].sort_values(["length", "vec_id"], ascending=[False, True])
        if not len(q) or not len(c):
            return none
        qx, cx = (widen(unpack(s["vector"], np.float64)) for s in (q, c))
        qr, cr = qx @ axes, cx @ axes
        rest = [np.linalg.norm(x[:, head:], axis=1) for x in (qr, cr)]
        q_id, c_id = q["vec_id"].to_numpy(), c["vec_id"].to_numpy()
        q_len, c_len = q["length"].to_numpy(), c["length"].to_numpy()
        least = q["least"].to_numpy().copy()
        best = np.full((len(q), k), -np.inf)
        found = []
        for at in range(0, len(c), step):
            s = slice(at, at + step)
            slack = 1e-6 * (1 + q_len[:, None] * c_len[at])
            live = np.flatnonzero(q_len * c_len[at] + slack[:, 0] >= least)
            if not len(live):
                break
            bound = (qr[live, :head] @ cr[s, :head].T + rest[0][live, None] * rest[1][None, s]
                     + slack[live])
            cand = bound >= least[live, None]
            i, j = np.nonzero(cand & (q_id[live, None] != c_id[None, s]))
            i, j = live[i], j + at
            score = np.einsum("ij,ij->i", qx[i], cx[j])
            keep = score >= least[i]
            i, j, score = i[keep], j[keep], score[keep]
            found.append(pd.DataFrame({"query_id": q_id[i], "vec_id": c_id[j],
                                       "score": score.astype(np.int64)}))
            rank = pd.Series(-score).groupby(i).rank(method="first").to_numpy().astype(int) - 1
            new = np.full((len(q), k), -np.inf)
            new[i[rank < k], rank[rank < k]] = score[rank < k]
            best = -np.sort(-np.concatenate([best, new], axis=1), axis=1)[:, :k]
            least = np.maximum(least, best[:, -1])
        if not found:
            return none
        out = pd.concat(found).sort_values(["query_id", "score", "vec_id"],
                                           ascending=[True, False, True])
        return out.groupby("query_id").head(k)
    return run


def top_inner_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, head: int = 16,
                       block_rows: int = 4096, query_rows: int = 512) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; components count as the whole
    number floor(``scale`` * x).  ``is_query`` is a condition on vec_id.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  Vectors that are null, empty or hold null or non-finite
    components take no part; a shorter vector counts as filled with zeros.
    """
    ship_package(vectors.sparkSession)
    rows = written(vectors.where("vec_id is not null").select("vec_id", "embedding", F.coalesce(
        is_query, F.lit(False)).alias("is_query")).mapInPandas(
            _whole_numbers(scale), "vec_id long, vector binary, length double, is_query boolean"),
        "whole-vectors")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, parts = -(-n // block_rows) or 1, -(-n_queries // query_rows) or 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    candidates = written(rows.drop("is_query").repartitionByRange(blocks, F.desc("length"), "vec_id")
                         .withColumn("block", F.spark_partition_id()), "length-blocks")
    longest = candidates.groupBy("block").agg(F.max("length").alias("longest"))
    last = longest.agg(F.max("block")).first()[0] or 0  # Spark may make more blocks than asked for
    queries = rows.where("is_query").select("vec_id", "vector", "length", part)
    search = _search(_axes(rows), k, head)
    schema = "query_id long, vec_id long, score long"

    def scored(asked: DataFrame, offered: DataFrame) -> DataFrame:
        # Candidates go only to the groups of queries that still ask for their block.
        offered = offered.join(asked.select("block", "part").distinct(), "block")
        both = asked.withColumn("query_part", F.lit(True)).unionByName(
            offered.withColumns({"query_part": F.lit(False), "least": F.lit(0.0)}))
        return map_groups(both, ["block", "part"], schema, search)

    start = queries.withColumns({"block": F.lit(0), "least": F.lit(float("-inf"))})
    first = written(scored(start, candidates.where("block = 0")), "first-scores")
    bound = (first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("s"))
             .where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "s"))
    asked = (queries.join(bound, "vec_id", "left")
             .withColumn("least", F.coalesce(F.col("s").cast("double"), F.lit(float("-inf"))))
             .drop("s").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))))
    asked = (asked.where("block > 0").join(longest, "block")
             .where(F.col("length") * F.col("longest") * 1.000001 + 1 >= F.col("least")).drop("longest"))
    best = first.unionByName(scored(asked, candidates.where("block > 0")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
