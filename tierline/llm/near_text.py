"""Near-duplicate documents by HyperMinHash sketches, confirmed on full sets.

Each document's set of word shingles is hashed once.  The hash's first bits
choose one of the sketch's buckets; a bucket keeps its smallest value as a
HyperMinHash register: the count of leading zeros and the first mantissa
bits, one byte in all (Yu and Weber, "HyperMinHash: MinHash in LogLog
space").  The work then runs on the distinct sets only:

1. Bands of registers name buckets; each member of a bucket is paired with
   the bucket's smallest member, so a hot bucket costs one pair per member.
2. Pairs whose estimated similarity, corrected for register collisions, can
   reach the threshold are confirmed on the full sets, and components of the
   confirmed links are found.
3. Where a bucket still holds several components, members of different ones
   are compared by their sketches too, in blocks of bounded size.  Components
   that may be linked form a family, whose full sets are then compared in
   blocks.  Both steps return only pairs that join components, at most one
   per member, so a group's pairs are never written out.

Two documents with a similarity at the threshold share no band with a
probability of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.store import block_pairs, map_groups, tidy, written
from tierline.llm.words import U, distinct, mix, shingle_set
from tierline.operators.graph import component_roots
from tierline.session import ship_package

REGISTERS = 256
BAND = 5
MANTISSA_BITS = 4
#: Standard errors by which an estimate may fall short before a pair is given up.
MARGIN = 4.0


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of hashes; 0 marks an empty bucket."""
    out = np.zeros(REGISTERS, np.uint8)
    bucket = (shingles >> U(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    # A float's exponent and fraction are the leading zeros and mantissa wanted.
    bits = ((shingles[first] << U(8)) | U(1)).astype(np.float64).view(U)
    zeros = np.clip(1086 - (bits >> U(52)).astype(int), 0, 14)
    mantissa = ((bits >> U(52 - MANTISSA_BITS)) & U((1 << MANTISSA_BITS) - 1)).astype(int)
    out[bucket[first]] = 1 + (zeros << MANTISSA_BITS) + mantissa
    return out


def _collision_table() -> np.ndarray:
    """Chance that two different minima share a register, by log2 of each bucket's load."""
    load = 2.0 ** np.arange(-4, 12)[:, None]
    edge = 2.0 ** -np.arange(0, 16)
    reach = (1 - edge) ** np.maximum(load, 1)  # the minimum exceeds the edge
    reach[:, -1] = 1
    share = np.diff(reach, axis=1)
    return share @ share.T / (1 << MANTISSA_BITS)


_COLLISIONS = _collision_table()


def may_reach(threshold: float, a: np.ndarray, b: np.ndarray,
              n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether sets with these (row-aligned) sketches and sizes may be that similar.

    The Jaccard similarity is estimated from equal registers, corrected for
    chance collisions.  The estimate's standard error is that of a sample
    drawn without return: buckets in use, out of the size of the union.
    """
    used = ((a | b) != 0).sum(-1)
    same = ((a == b) & (a != 0)).sum(-1) / np.maximum(used, 1)
    load = [np.clip(np.log2(np.maximum(n, 1) / REGISTERS).round().astype(int) + 4, 0, 15)
            for n in (n_a, n_b)]
    chance = _COLLISIONS[load[0], load[1]]
    union = (n_a + n_b) / (1 + threshold)
    error = np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1)
                    * np.maximum(1 - used / union, 1 / REGISTERS))
    return (((same - chance) / (1 - chance) >= threshold - MARGIN * error)
            & (np.minimum(n_a, n_b) >= threshold * np.maximum(n_a, n_b) * (1 - 1e-9)))


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each row's registers.

    An empty bucket borrows the next filled one's register, so that small
    sets collide by their similarity too.
    """
    n = len(registers)
    place = np.where(registers > 0, np.arange(REGISTERS), 2 * REGISTERS)
    wrapped = np.concatenate([place, place + REGISTERS], axis=1)
    source = np.minimum.accumulate(wrapped[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS]
    value = np.take_along_axis(registers, source % REGISTERS, 1).astype(U)
    value += (source - np.arange(REGISTERS)).astype(U) << U(8)
    bands = REGISTERS // BAND
    key = np.tile(np.arange(bands, dtype=U), (n, 1))
    for i in range(BAND):
        key = mix(key * U(0x9E3779B97F4A7C15) + value[:, i:bands * BAND:BAND])
    return key.view(np.int64)


def _sketches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text, width)
                h = mix(s + U(7))
                rows.append((len(s), int(s.sum().view(np.int64)),
                             int(np.bitwise_xor.reduce(h).view(np.int64)) if len(s) else 0,
                             sketch(s).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "registers"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out
    return run


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            keys = band_keys(_matrix(part["registers"]))
            yield pd.DataFrame({"key": keys.ravel(),
                                "node": np.repeat(part["node"].to_numpy(), keys.shape[1])})


def _matrix(registers: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(registers), np.uint8).reshape(-1, REGISTERS)


def _likely(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.loc[may_reach(threshold, _matrix(b["registers_a"]),
                                      _matrix(b["registers_b"]), b["n_a"].to_numpy(),
                                      b["n_b"].to_numpy()), ["src", "dst"]]
    return run


def joining(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray,
            part: np.ndarray) -> list[tuple[int, int]]:
    """Few of the pairs ``linked`` marks that join the same parts as all of them do.

    ``part`` numbers the part that each member is in and is updated;
    ``rows`` and ``columns`` are the members that the matrix compares.
    """
    out = []
    apart = linked & (part[rows, None] != part[columns])
    for k in np.flatnonzero(apart.any(1)):
        i, there = rows[k], columns[apart[k]]
        near, first = np.unique(part[there], return_index=True)
        other = near != part[i]
        if other.any():
            out += [(i, j) for j in there[first[other]]]
            part[np.isin(part, near)] = part[i]
    return out


def _compare(group: pd.DataFrame, at_once: int, links) -> pd.DataFrame:
    """Pairs of one group's two blocks that join different components.

    ``links(rows, columns)`` marks the linked pairs, for about ``at_once`` pairs a call.
    At most one pair per member comes out, however many are linked.
    """
    label, node, block = (group[c].to_numpy() for c in ("label", "node", "block"))
    a, b = (np.flatnonzero(block == group[side].iloc[0]) for side in ("block_a", "block_b"))
    labels, part, counts = np.unique(label, return_inverse=True, return_counts=True)
    rare = part != counts.argmax()  # of two components, one at least is rare
    out = []
    other = b if group["block_a"].iloc[0] != group["block_b"].iloc[0] else b[:0]
    for left, right in ((a[rare[a]], b), (other[rare[other]], a[~rare[a]])):
        step = max(1, at_once // max(1, len(right)))
        for at in range(0, len(left) if len(right) else 0, step):
            rows = left[at:at + step]
            columns = right[(part[rows, None] != part[right]).any(0)]
            if len(columns):
                out += joining(links(rows, columns), rows, columns, part)
    pairs = node[np.array(out, int).reshape(-1, 2)]
    return pd.DataFrame({"src": pairs.max(1), "dst": pairs.min(1)})


def _likely_across(threshold: float):
    """Pairs of a bucket that join components whose members may be similar enough."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        registers, n = _matrix(group["registers"]), group["n_shingles"].to_numpy()
        return _compare(group, 4096, lambda i, j: may_reach(
            threshold, registers[i[:, None]], registers[j[None]], n[i[:, None]], n[j[None]]))
    return run


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left with every right set."""
    values = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*map(distinct, values), assume_unique=True)
    found = []
    for side, value in zip((left, right), values):
        row = np.repeat(np.arange(len(side)), [len(s) for s in side])
        hit = np.isin(value, common)
        column = np.searchsorted(common, value[hit])
        order = np.argsort(column, kind="stable")
        found.append((row[hit][order], column[order]))
    out = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, len(common), 2048):
        dense = []
        for side, (row, column) in zip((left, right), found):
            i, j = np.searchsorted(column, (at, at + 2048))
            m = np.zeros((len(side), 2048), np.float32)
            m[row[i:j], column[i:j] - at] = 1
            dense.append(m)
        out += (dense[0] @ dense[1].T).astype(np.int64)
    return out


def _links_across(width: int, percent: int):
    """Pairs of a group that join components by a link between full sets."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        if group["label"].nunique() < 2:
            return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
        sets = [shingle_set(text, width) for text in group["text"]]
        n = np.array([len(s) for s in sets])

        def links(i, j):
            both = intersections([sets[x] for x in i], [sets[x] for x in j])
            return (both > 0) & (100 * both >= percent * (n[i[:, None]] + n[j] - both))
        return _compare(group, 1 << 20, links)
    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, hub = None, None
        for b in batches:
            keep = np.zeros(len(b), bool)
            for k, (text, other) in enumerate(zip(b["text_a"], b["text_b"])):
                if other != last:  # rows of one hub come together
                    last, hub = other, shingle_set(other, width)
                s = shingle_set(text, width)
                both = len(np.intersect1d(s, hub, assume_unique=True))
                keep[k] = both > 0 and 100 * both >= percent * (len(s) + len(hub) - both)
            yield b.loc[keep, ["src", "dst"]]
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75,
                    block_rows: int = 1024, block_shingles: int = 2_000_000) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` in a hundred.

    ``docs`` has doc_id and text.  Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable by links, itself
    included) and kept (whether the row has that id).  Texts that are null or
    have no words link with nothing; equal sets always link.  Rows that share
    a doc_id count as one document; rows without one are kept, unlinked.
    """
    ship_package(docs.sparkSession)
    source = docs.select("doc_id", "text")
    rows = written(source.mapInPandas(
        _sketches(width), "doc_id long, n_shingles long, set_a long, set_b long, registers binary"),
        "shingle-sketches")
    named = rows.where("n_shingles > 0 and doc_id is not null")
    sets = ["n_shingles", "set_a", "set_b"]
    nodes = written(named.groupBy(*sets).agg(F.min(F.struct("doc_id", "registers")).alias("m"))
                    .select(*sets, F.col("m.doc_id").alias("node"), "m.registers"), "distinct-sets")
    sketches = nodes.select("node", "n_shingles", "registers")
    buckets = written(nodes.select("node", "registers")
                      .mapInPandas(tidy(_bands), "key long, node long"), "band-keys").repartition("key")
    hubs = (buckets.groupBy("key").agg(F.min("node").alias("dst"), F.count(F.lit(1)).alias("n"))
            .where("n > 1"))
    shared = written(buckets.join(hubs, "key").select("key", "node", "dst"), "shared-buckets")
    stars = (shared.where(F.col("node") != F.col("dst"))
             .select(F.col("node").alias("src"), "dst").distinct())
    threshold = percent / 100

    def side(name: str, end: str) -> DataFrame:
        return sketches.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("registers").alias(f"registers_{name}"))

    likely = written(stars.join(side("a", "src"), "src").join(side("b", "dst"), "dst")
                     .mapInPandas(tidy(_likely(threshold)), "src long, dst long"), "likely-pairs")

    def confirmed(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
        texts = written(source.join(ends, "doc_id"), "compared-texts")
        a = texts.select(F.col("doc_id").alias("src"), F.col("text").alias("text_a"))
        b = texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("text_b"))
        return written(pairs.join(a, "src").join(b, "dst")
                       .mapInPandas(tidy(_confirm(width, percent)), "src long, dst long"), "links")

    same_id = (named.join(nodes.select(*sets, "node"), sets)
               .select(F.col("doc_id").alias("src"), F.col("node").alias("dst")))
    links = confirmed(likely)
    roots = component_roots(links)
    label = F.coalesce("dst", "node")
    placed = shared.drop("dst").join(roots.withColumnRenamed("src", "node"), "node", "left").select(
        "key", "node", label.alias("label"))
    members = F.xxhash64("node")
    mixed = (placed.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b"),
                                       F.count(F.lit(1)).alias("n"), F.bit_xor(members).alias("x"),
                                       F.sum(members % (1 << 31)).alias("y"))
             .where("a < b and n > 2")
             .groupBy("a", "b", "n", "x", "y").agg(F.min("key").alias("key"))  # equal buckets once
             .select("key"))
    open_rows = block_pairs(placed.join(mixed, "key"), ["key"], "node", block_rows)
    likely = written(map_groups(open_rows.join(sketches, "node"), ["key", "block_a", "block_b"],
                                "src long, dst long", _likely_across(threshold)).distinct(),
                     "pairs-across")
    # Components joined by likely pairs form a family; its full sets are compared in blocks.
    family = component_roots(roots.unionByName(likely))
    ends = likely.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    unsure = (ends.join(family, "src", "left").select(F.coalesce("dst", "src").alias("family"))
              .distinct())
    members = (nodes.select("node", "n_shingles")
               .join(family.select(F.col("src").alias("node"), F.col("dst").alias("family")),
                     "node", "left")
               .withColumn("family", F.coalesce("family", "node")).join(unsure, "family")
               .join(roots.withColumnRenamed("src", "node"), "node", "left")
               .select("family", "node", "n_shingles", label.alias("label")))
    compared = block_pairs(members, ["family"], "node", block_rows, weight="n_shingles",
                           block_weight=block_shingles)
    texts = written(source.withColumnRenamed("doc_id", "node")
                    .join(members.select("node"), "node", "left_semi").distinct(), "family-texts")
    more = written(map_groups(compared.join(texts, "node"), ["family", "block_a", "block_b"],
                              "src long, dst long", _links_across(width, percent)), "links-across")
    links = links.unionByName(more).unionByName(same_id)
    roots = component_roots(links)
    return (rows.select("doc_id", "n_shingles")
            .join(roots.select(F.col("src").alias("doc_id"), "dst"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("dst", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
