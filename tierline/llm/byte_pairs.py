"""Byte-pair encoding of whole corpora, each distinct word encoded once.

A text is split into words by a pattern, and every word is encoded by itself,
so equal words always get equal ids.  Blocks of documents number their words;
a block sends each of its words once to the task that owns it, where all
copies from all blocks meet and the word is encoded once.  The ids travel
back to the block and take the words' places in its documents.

Words of a block that have the same owner share a row, and documents travel
as word numbers, so the exchange is smaller than the texts.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.squeezed import squeeze, unsqueeze
from tierline.session import ship_package

#: Contractions, letters, digits or other signs after at most one blank, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words are dealt to this many owners by a hash; more than tasks, so that tasks share them evenly.
OWNERS = 4096
#: Characters of text that share one numbering of words.
BLOCK_CHARS = 12_000_000
_NUMBERED = ["place", "block", "id", "numbers", "payload"]


def read_tokens(path: str) -> list[bytes]:
    """The bytes of every token by rank, from a file with lines of base64 text and rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[r] for r in range(len(ranks))]


def _number_words(pattern: str):
    """Blocks of documents as word numbers, with the blocks' words by owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = regex.compile(pattern).findall
        ids, coded, numbers, chars = [], [], defaultdict(count().__next__), 0
        for batch in batches:
            for at in range(len(batch)):  # one text at a time, not all as Python strings
                text = batch.column(1)[at].as_py() or ""
                words = words_of(text)
                coded.append(squeeze(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))))
                ids.append(batch.column(0)[at])
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    yield from _block(ids, coded, numbers)
                    ids, coded, numbers, chars = [], [], defaultdict(count().__next__), 0
        if ids:
            yield from _block(ids, coded, numbers)
    return run


def _block(ids: list, coded: list[bytes], numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
    by_owner = defaultdict(lambda: ([], []))
    for word, number in numbers.items():
        raw = word.encode()
        places, words = by_owner[zlib.crc32(raw) % OWNERS]
        places.append(number)
        words.append(raw)
    heads = [squeeze(np.concatenate([np.diff(np.array(places, np.uint32), prepend=np.uint32(0)),
                                     np.fromiter(map(len, words), np.uint32, len(words))]))
             for places, words in by_owner.values()]
    payload = [zstandard.compress(b"".join(words), 1) for _, words in by_owner.values()]
    digest = hashlib.blake2b(digest_size=12)
    for part in (*coded, *payload):
        digest.update(part)
    block, owners = digest.hexdigest(), list(map(str, by_owner))
    none = pa.nulls(len(owners), ids[0].type)
    yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array([block] * len(owners)), none,
                                      pa.array(heads, pa.binary()), pa.array(payload, pa.binary())], _NUMBERED)
    yield pa.RecordBatch.from_arrays([pa.array([block] * len(ids)), pa.nulls(len(ids), pa.string()),
                                      pa.array([i.as_py() for i in ids], ids[0].type),
                                      pa.array(coded, pa.binary()), pa.nulls(len(ids), pa.binary())], _NUMBERED)


def _encode_words(tokens: list[bytes], pattern: str):
    """The ids of every word, for the block that sent it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("words", pat_str=pattern, special_tokens={}, mergeable_ranks={
            t: rank for rank, t in enumerate(tokens)}).encode_ordinary
        owner, known = None, {}
        for batch in batches:
            keys, numbers, payload = [], [], []
            for key, block, heads, words in zip(*(batch.column(c).to_pylist() for c in (0, 1, 3, 4))):
                if block is None:
                    continue  # a document: it already is where its words will come
                if key != owner:
                    owner, known = key, {}
                deltas, sizes = np.split(unsqueeze(heads, np.uint32), 2)
                words, ends, ids = zstandard.decompress(words), np.cumsum(sizes).tolist(), []
                for start, end in zip([0, *ends], ends):
                    word = words[start:end]
                    if word not in known:
                        known[word] = encode(word.decode())
                    ids.append(known[word])
                keys.append(block)
                numbers.append(squeeze(np.concatenate([deltas, np.fromiter(map(len, ids), np.uint32, len(ids))])))
                payload.append(squeeze(np.array([t for word in ids for t in word], np.uint32)))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(numbers, pa.binary()),
                                              pa.array(payload, pa.binary())], ["place", "numbers", "payload"])
    return run


def _replace_words(docs: pa.Table, words: pa.Table) -> pa.Table:
    """A block's documents with the ids of their words in place of the words' numbers."""
    if not len(docs) or docs["block"][0].is_valid:  # an owner's words, not documents
        return pa.table({"id": docs["id"].slice(0, 0), "ids": pa.array([], pa.binary())})
    parts = [(np.zeros(0, np.uint32),) * 3] + [(*np.split(unsqueeze(n, np.uint32), 2), unsqueeze(p, np.uint32))
             for n, p in zip(words["numbers"].to_pylist(), words["payload"].to_pylist())]
    ids = np.concatenate([p for _, _, p in parts])
    number = np.concatenate([np.cumsum(deltas) for deltas, _, _ in parts])
    size, start = np.zeros((2, int(number.max(initial=0)) + 1), np.int64)
    sizes = np.concatenate([s for _, s, _ in parts]).astype(np.int64)
    size[number], start[number] = sizes, np.cumsum(sizes) - sizes
    coded = [unsqueeze(raw.as_py(), np.uint32) for raw in docs["numbers"]]
    ends = np.cumsum([0, *(size[codes].sum() for codes in coded)])
    out = np.empty(ends[-1], "<u4")  # the texts' ids one after another, each written once
    for codes, begin, end in zip(coded, ends, ends[1:]):
        own = size[codes]
        out[begin:end] = ids[np.arange(end - begin) + np.repeat(start[codes] - (np.cumsum(own) - own), own)]
    return pa.table({"id": docs["id"], "ids": pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(coded), [None, pa.py_buffer(4 * ends), pa.py_buffer(out)]).cast(pa.binary())})


def encode(docs: DataFrame, tokens: list[bytes], doc_id: str = "doc_id", text: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """The token ids of every text: columns ``doc_id`` and ``ids``.

    ``tokens`` are the vocabulary's tokens by rank (:func:`read_tokens`).
    ``ids`` holds little-endian unsigned 32-bit numbers.  A null or empty text
    has none; rows that share an id are encoded each; other columns are left
    out, whatever their names.  ``docs`` should be a stored table: if a lost
    task finds its rows in another order when it reads them again, the job
    fails rather than mix up words.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    numbered = docs.select(F.col(doc_id), F.col(text)).mapInArrow(_number_words(pattern), (
        f"place string, block string, id {kind}, numbers binary, payload binary")).repartition("place")
    # Words go to their owner and documents to their block's place in one exchange; the ids follow them.
    words = numbered.sortWithinPartitions("place").mapInArrow(
        _encode_words(tokens, pattern), "place string, numbers binary, payload binary")
    return (numbered.groupBy("place").cogroup(words.groupBy("place"))
            .applyInArrow(_replace_words, f"id {kind}, ids binary").withColumnRenamed("id", doc_id))


def decode(coded: DataFrame, tokens: list[bytes], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``coded`` with a column ``out``: the bytes of the tokens whose ids ``ids`` holds, joined.

    The table of token bytes has one row a rank, so it goes whole to every
    task.  Null ids decode to null; an id without a token is an error.
    """
    def look_up(column: pa.Array) -> pa.Array:
        return pa.array([None if raw is None else
                         b"".join(map(tokens.__getitem__, np.frombuffer(raw.as_buffer(), "<u4").tolist()))
                         for raw in (r if r.is_valid else None for r in column)], pa.binary())

    return coded.withColumn(out, F.arrow_udf(look_up, "binary")(F.col(ids)))
