"""Near-duplicate vectors by Euclidean p-stable hashing, checked by exact cosine.

A vector scaled to length one is projected on random normal directions; each
projection is shifted and cut into steps of a fixed width (Datar et al.,
"Locality-sensitive hashing scheme based on p-stable distributions").  The
steps of a few directions name a bucket, and several independent tables
make it likely that close vectors share one.  Inside a bucket all vectors of
one label are compared exactly, block against block, so a bucket of any size
is spread over tasks of bounded size.  A pair counts only in the first table
where its buckets agree, so links are counted once without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.store import block_pairs, map_groups, written
from tierline.llm.vectors import pack, unpack, usable
from tierline.operators.graph import component_roots
from tierline.session import ship_package


def _buckets(tables: int, directions: int, width: float, seed: int):
    """For each usable vector one row per table, with the bucket keys of all tables."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn: dict[int, tuple] = {}
        weigh = np.random.default_rng(seed + 1).integers(1, 1 << 62, directions) | 1
        for batch in batches:
            batch = batch[[usable(v) for v in batch["embedding"]]]
            size = batch["embedding"].map(len)
            for dim, part in batch.groupby(size):
                if dim not in drawn:
                    r = np.random.default_rng(seed)
                    drawn[dim] = (r.normal(size=(dim, tables * directions)),
                                  r.uniform(0, width, tables * directions))
                x = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                norm = np.linalg.norm(x, axis=1)
                x, part, norm = x[norm > 0], part[norm > 0], norm[norm > 0]
                if not len(part):
                    continue
                lines, shift = drawn[dim]
                step = np.floor(((x / norm[:, None]) @ lines + shift) / width).astype(np.int64)
                key = (step.reshape(len(part), tables, directions) * weigh).sum(-1)
                key = (key ^ (key >> 32)).astype(np.int32)
                n = len(part)
                yield pd.DataFrame({
                    "label": np.repeat(part["label"].to_numpy(), tables),
                    "bucket_table": np.tile(np.arange(tables), n), "bucket": key.ravel(),
                    "vec_id": np.repeat(part["vec_id"].to_numpy(), tables),
                    "vector": np.repeat(pack(x), tables),
                    "buckets": np.repeat(pack(key), tables)})
    return run


def _links(threshold: float):
    """Links per vector that this bucket is the first to find, and their components."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        table, ids = group["bucket_table"].iloc[0], group["vec_id"].to_numpy()
        block = group["block"].to_numpy()
        own = group["block_a"].iloc[0] == group["block_b"].iloc[0]
        a, b = (np.flatnonzero(block == group[side].iloc[0]) for side in ("block_a", "block_b"))
        x = unpack(group["vector"], np.float64)
        x /= np.linalg.norm(x, axis=1)[:, None]
        i, j = np.nonzero(x[a] @ x[b].T >= threshold)
        i, j = a[i], b[j]
        if own:
            i, j = i[i != j], j[i != j]
        if not len(i):
            return pd.DataFrame({"vec_id": ids[:0], "n": ids[:0], "root": ids[:0]})
        keys = unpack(group["buckets"], np.int32)
        first = np.ones(len(i), bool)
        for t in range(table):
            first &= keys[i, t] != keys[j, t]
        ends = i[first] if own else np.concatenate([i[first], j[first]])
        n = np.bincount(ends, minlength=len(ids))
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
        return pd.DataFrame({"vec_id": ids, "n": n, "root": root})[(n > 0) | (root != ids)]
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = 20,
                           directions: int = 8, width: float = 2.0, seed: int = 17,
                           block_rows: int = 1024) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``threshold``.

    ``vectors`` has vec_id, embedding and label.  Returns per row vec_id,
    n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable) and kept.  A pair at a cosine of 0.93 shares a bucket
    with a probability of 0.998, closer pairs nearly always.  Rows whose
    label is null, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing.
    """
    ship_package(vectors.sparkSession)
    source = vectors.select("vec_id", "embedding", "label")
    label = source.schema["label"].dataType.simpleString()
    rows = source.where("label is not null and vec_id is not null").mapInPandas(
        _buckets(tables, directions, width, seed),
        f"label {label}, bucket_table int, bucket int, vec_id long, vector binary, buckets binary")
    keys = ["label", "bucket_table", "bucket"]
    found = written(map_groups(block_pairs(written(rows, "vector-buckets"), keys, "vec_id",
                                           block_rows), [*keys, "block_a", "block_b"],
                               "vec_id long, n long, root long", _links(threshold)), "vector-links")
    roots = component_roots(found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (source.select("vec_id").join(counts, "vec_id", "left")
            .join(roots.withColumnRenamed("src", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("dst", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
