"""Removal of passages that an earlier document has already.

A window is a fixed number of consecutive words.  Its minimiser is the word
of least rank in it, long words first, so that common words seldom serve.
Consecutive windows mostly share their minimiser; such a run travels as one
packed string (a super-k-mer) to the minimiser's bucket, where equal windows
are sure to meet.  There the windows are cut out again and sorted, and equal
neighbours show which windows start in a document with a smaller id.

Runs of one batch are packed per bucket and compressed.  A run that an
earlier document of the same batch has already is known to be a repeat, and
only its place travels, so a passage copied a million times reaches its
bucket once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.store import written
from tierline.llm.words import U, mix, word_hashes
from tierline.session import ship_package

#: Text bytes whose runs are packed together, and run bytes meant for one bucket.
BATCH_BYTES, BUCKET_BYTES = 8 << 20, 6 << 20


def _minimisers(words: list[bytes], text: bytes, width: int) -> np.ndarray:
    """The least word rank of each window of ``width`` words."""
    short = np.maximum(15 - np.fromiter(map(len, words), np.int64, len(words)), 0).astype(U)
    rank = (word_hashes(text) >> U(4)) | (short << U(60))
    span = 1
    while 2 * span <= width:
        rank = np.minimum(rank[:-span], rank[span:])
        span *= 2
    return np.minimum(rank[:len(rank) - (width - span)], rank[width - span:])


def runs(text: str, width: int) -> Iterator[tuple[int, int, bytes, int]]:
    """(first window, windows, words joined by a space, minimiser) of each run."""
    raw = text.encode()
    words = raw.split()
    if len(words) < width:
        return
    least = _minimisers(words, raw, width)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
    for a, b, key in zip(starts[:-1].tolist(), starts[1:].tolist(), mix(least[starts[:-1]]).tolist()):
        yield a, b - a, b" ".join(words[a:b + width - 1]), key


def _pack(rows: list[tuple[int, int, int, int, bytes]]) -> bytes:
    numbers = np.array([r[:4] for r in rows], np.int64).T.tobytes()
    raw = len(rows).to_bytes(8, "little") + numbers + b"\n".join([r[4] for r in rows])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> tuple[np.ndarray, list[bytes]]:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    n = int.from_bytes(raw[:8], "little")
    return np.frombuffer(raw, np.int64, 4 * n, 8).reshape(4, n), raw[8 + 32 * n:].split(b"\n")


def _packed_runs(width: int, buckets: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].map(len).cumsum() // BATCH_BYTES
            for _, part in batch.groupby(size):
                out: dict[int, list] = {}
                first: dict[bytes, int] = {}
                for doc, key, text in part.sort_values("doc_id").itertuples(index=False):
                    for start, n, words, least in runs(text, width):
                        if first.setdefault(words, doc) < doc:
                            words = b""  # known to be a repeat
                        out.setdefault(least % buckets, []).append((doc, key, start, n, words))
                yield pd.DataFrame({"bucket": list(out), "packed": [_pack(r) for r in out.values()]})
    return run


def _repeats(width: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(p) for p in group["packed"]]
        doc, key, start, size = np.concatenate([p[0] for p in parts], axis=1)
        words = [w for p in parts for w in p[1]]
        order = np.argsort(doc, kind="stable").tolist()
        windows: list[bytes] = []
        owner: list[int] = []
        for i in order:
            text = words[i]
            if text:
                ends = [-1, *(np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()), len(text)]
                windows += [text[a + 1:b] for a, b in zip(ends, ends[width:])]
                owner += [i] * (len(ends) - width)
        # Equal windows come together, the one of the smallest doc_id first.
        doc_of, repeated = doc.tolist(), np.zeros(len(windows), bool)
        last, first_doc = None, 0
        for at in sorted(range(len(windows)), key=windows.__getitem__):
            if windows[at] != last:
                last, first_doc = windows[at], doc_of[owner[at]]
            elif doc_of[owner[at]] > first_doc:
                repeated[at] = True
        whole = np.flatnonzero([not w for w in words])
        owner = np.array(owner, np.int64)
        new = np.ones(len(owner), bool)
        new[1:] = owner[1:] != owner[:-1]
        inside = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        edge = repeated & (new | ~np.roll(repeated, 1))  # first repeated window of a stretch
        at = np.flatnonzero(edge)
        stretch = np.cumsum(edge)[repeated]
        long = np.bincount(stretch, minlength=len(at) + 1)[1:]
        i = np.concatenate([owner[at], whole])
        return pd.DataFrame({"doc_id": doc[i], "text_key": key[i],
                             "start": start[i] + np.concatenate([inside[at], np.zeros(len(whole), int)]),
                             "n": np.concatenate([long, size[whole]])})
    return run


def _cut(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["found"]):
                words = (text or "").encode().split()
                n = len(words)
                if found is not None and len(found):
                    cover = np.zeros(n + 1, np.int64)
                    at = np.array([(r["start"], r["start"] + r["n"] + width - 1) for r in found])
                    np.add.at(cover, at[:, 0], 1)
                    np.add.at(cover, at[:, 1], -1)
                    keep = np.cumsum(cover)[:n] == 0
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                rows.append((n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"]).assign(
                doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_words", "n_removed", "kept_text"]]
    return run


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Texts without the words of windows that also start in a document with a smaller id.

    ``docs`` has doc_id and text.  Returns per row doc_id, n_words, n_removed
    and kept_text, the kept words joined by one space.  Windows are judged on
    the input, not on what is left.  Null and short texts lose nothing, nor do
    rows without a doc_id; rows that share one do not count as earlier than
    each other.
    """
    ship_package(docs.sparkSession)
    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    named = source.where("doc_id is not null and text is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, 3 * total // BUCKET_BYTES)
    packed = named.mapInPandas(_packed_runs(width, buckets), "bucket long, packed binary")
    found = written(packed.groupBy("bucket").applyInPandas(
        _repeats(width), "doc_id long, text_key long, start long, n long"), "repeated-windows")
    by_text = found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n")).alias("found"))
    return source.join(by_text, ["doc_id", "text_key"], "left").select("doc_id", "text", "found").mapInPandas(
        _cut(width), "doc_id long, n_words long, n_removed long, kept_text string")
