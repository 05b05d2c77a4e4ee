"""Packing of tokenised documents into sequences of fixed length.

Documents are tokenised where they lie; only the number of pieces of each
length, at most one number per possible length, reaches the driver.  There
the instance is reduced by dominance (Martello and Toth): a piece and its
exact complement fill a sequence better than any other choice, and where no
two more pieces fit beside a long one, the longest that does is best.  Such
sequences are fixed; best fit packs the rest.  The plan names, for every
length, which ranks go to which sequences, and the pieces look up their place
by their rank among pieces of their length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.store import left_over, tidy, written
from tierline.session import ship_package

#: Words whose token ids a worker remembers at a time.
REMEMBERED = 150_000
#: Signs that may follow a word; an apostrophe can belong to it.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokens:
    """Token ids of texts as bytes, each distinct word tokenised once.

    For tokenizers that never join text across white space.  New words go
    through the tokenizer's own steps: normalise, cut into pieces, ask the model
    once for each distinct piece.  A word of Latin letters with signs after it
    skips the first two where the tokenizer cuts such words between both.  Texts
    that hold one of the tokenizer's added tokens go through it whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        # Some are looked for after normalising, so their case may differ.
        self.added = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()]
        self.normalizer, self.cutter, self.model = (
            tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model)
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        cut = {c: self._cut(chr(c)) for c in range(0x250) if chr(c).isalpha()}
        self.letters = {c: pieces[0] for c, pieces in cut.items() if len(pieces) == 1}
        self.latin = re.compile(f"[{''.join(map(chr, self.letters))}]+")
        self.cuts_at_signs = self._cut("aB.") == ["ab", "."]

    def _cut(self, text: str) -> list[str]:
        plain = self.normalizer.normalize_str(text)
        return [piece for piece, _ in self.cutter.pre_tokenize_str(plain)]

    def _ids(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
            self.pieces[piece] = ids
        return ids

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(_SIGNS)
        if self.cuts_at_signs and self.latin.fullmatch(stem):
            ids = self._ids(stem.translate(self.letters))
            if len(stem) < len(text):
                signs = text[len(stem):].encode()
                ids += self.words.get(signs) or self._whole(signs)
        else:
            ids = self._whole(word)
        self.words[word] = ids
        return ids

    def _whole(self, word: bytes) -> bytes:
        ids = self.words[word] = b"".join(map(self._ids, self._cut(word.decode())))
        return ids

    def encode(self, text: str) -> bytes:
        lower = text.lower()
        if any(t in lower for t in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        known, learn = self.words.get, self._learn
        return b"".join([ids if (ids := known(w)) is not None else learn(w)
                         for w in text.encode().split()])


def _pieces(path: str, size: int, end: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = left_over(path, lambda: WordTokens(path))
        close = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                ids = tokens.encode(text or "") + close
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy()[out.pop("at")])
            yield out
    return run


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) for all pieces counted by length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    fixed: dict[tuple[int, ...], int] = defaultdict(int)

    def fix(lengths: tuple[int, ...], n: int) -> None:
        fixed[lengths] += n
        for length in lengths:
            left[length] -= n

    fix((size,), int(left[size]))
    for long in range(size - 1, size // 2 - 1, -1):
        rest = size - long
        n = min(left[long], left[rest]) if long != rest else left[long] // 2
        if n:
            fix((long, rest), int(n))
    for long in range(size - 1, size // 2 - 1, -1):
        while left[long]:
            short = np.flatnonzero(left[:size - long + 1] - (np.arange(size - long + 1) == long))
            if not len(short):
                fix((long,), int(left[long]))
                continue
            two = 2 * short[0] if left[short[0]] > 1 else short[0] + (short[1] if len(short) > 1 else size)
            if long + two <= size:
                break  # two more pieces may fit: nothing dominates
            best = int(short[-1])
            fix((long, best), int(min(left[long], left[best]) if best != long else left[long] // 2))

    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        for room in sorted(r for r in open_by_room if r >= length):
            groups = open_by_room.pop(room)
            while groups and n:
                lengths, many = groups.pop()
                fit = min(room // length, n)
                use = min(many, n // fit)
                if use < many:
                    groups.append((lengths, many - use))
                open_by_room[room - fit * length].append((lengths + (length,) * fit, use))
                n -= use * fit
            if groups:
                open_by_room[room] += groups
            if not n:
                break
        fit = size // length
        for many, each in ((n // fit, fit), (int(n % fit > 0), n % fit)):
            if many:
                open_by_room[size - each * length].append(((length,) * each, many))
    rest = [g for groups in open_by_room.values() for g in groups]
    return [(k, n) for k, n in fixed.items() if n] + rest


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For every length, rows (first rank, first sequence, offset), by first rank."""
    taken: dict[int, int] = defaultdict(int)
    rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    sequence = 0
    for lengths, many in plan:
        offset = 0
        for length in lengths:
            rows[length].append((taken[length], sequence, offset))
            taken[length] += many
            offset += length
        sequence += many
    return {k: np.array(v) for k, v in rows.items()}


def _place(places: dict[int, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank, length = batch.pop("rank").to_numpy(), batch["length"].to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for size in np.unique(length):
                at, table = np.flatnonzero(length == size), places[size]
                row = table[np.searchsorted(table[:, 0], rank[at], "right") - 1]
                sequence[at], offset[at] = row[:, 1] + rank[at] - row[:, 0], row[:, 2]
            yield batch.assign(sequence_id=sequence, offset=offset)
    return run


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0,
         salts: int = 256) -> DataFrame:
    """Places of all documents in as few sequences of ``size`` tokens as best fit finds.

    ``docs`` has doc_id and text; ``tokenizer`` is a file that every executor
    can read.  A document's tokens are followed by the id ``end``; only longer
    ones are cut, into pieces of ``size``.  Returns per piece doc_id, piece,
    start, length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id and offset.  A null or empty text is one piece, the end alone.
    """
    ship_package(docs.sparkSession)
    pieces = written(docs.select("doc_id", "text").mapInPandas(tidy(_pieces(tokenizer, size, end), tokenizer), (
        "doc_id long, piece int, start long, length long, ids_crc32 long")), "token-pieces")
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(sizes, size))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("own", F.row_number().over(own) - 1).join(first, ["length", "salt"])
              .select(*pieces.columns, (F.col("first") + F.col("own")).alias("rank")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(_place(places), f"{schema}, sequence_id long, offset long")
