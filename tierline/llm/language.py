"""Languages of mixed-language texts, word by word.

A model holds, for each language of the labelled texts, how likely each
letter trigram is and which scripts the language is written in.  In a text,
a word's script narrows the candidate languages, the trigrams of its letters
score them, and the Viterbi algorithm labels the words with the best
sequence of languages, where every switch costs a penalty.  The language
with the most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.chars import SCRIPT_NAMES, code_points, lower_letters, script_of
from tierline.llm.sequences import viterbi
from tierline.llm.store import tidy
from tierline.session import ship_package

SLOTS = 1 << 15
#: Texts are scored in chunks of about this many characters.
CHUNK = 1 << 19


@dataclass
class LanguageModel:
    languages: list[str]
    gram_scores: np.ndarray      # trigram slot x language, log probability
    scripts: np.ndarray          # script x language, whether the language uses it
    least_fit: np.ndarray        # least mean log probability of text in each language


def trigram_slots(letters: np.ndarray) -> np.ndarray:
    """Table slot of the trigram around each letter; word ends count as 0."""
    a = np.zeros(len(letters) + 2, np.uint32)
    a[1:-1] = letters
    h = a[:-2] * np.uint32(0x9E3779B1) ^ a[1:-1] * np.uint32(0x85EBCA77) ^ a[2:] * np.uint32(0xC2B2AE3D)
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams, scripts = np.zeros(SLOTS, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)
            for text in texts:
                letters = lower_letters(code_points(text))
                found = letters > 0
                grams += np.bincount(trigram_slots(letters)[found], minlength=SLOTS)
                scripts += np.bincount(script_of(letters[found]), minlength=len(scripts))
            for kind, n in (("gram", grams), ("script", scripts)):
                at = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "kind": kind, "slot": at, "n": n[at]})


def train(docs: DataFrame, sample: int = 2000, least_share: float = 0.01) -> LanguageModel | None:
    """Learn from labelled texts (text, lang); None when there are none.

    At most about ``sample`` texts of each language are read, chosen by a
    hash of the text.  A language uses a script that holds at least
    ``least_share`` of its letters.  Text fits a language when its trigrams are
    nearer to the labelled texts, on average, than to trigrams never seen.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    sizes = known.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(float(sample)) / F.col("count"))
    chosen = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counts = (chosen.select("lang", "text").mapInPandas(_count, "lang string, kind string, slot int, n long")
              .groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n")).toPandas())
    if not len(counts):
        return None
    langs = sorted(counts["lang"].unique())
    tables = {}
    for kind, size in (("gram", SLOTS), ("script", len(SCRIPT_NAMES))):
        c = counts[counts["kind"] == kind]
        t = np.zeros((size, len(langs)))
        t[c["slot"], np.searchsorted(langs, c["lang"])] = c["n"]
        tables[kind] = t
    grams = tables["gram"] + 0.5
    scripts = tables["script"] >= least_share * tables["script"].sum(0)
    scores = np.log(grams / grams.sum(0))
    usual = (tables["gram"] * scores).sum(0) / np.maximum(tables["gram"].sum(0), 1)
    return LanguageModel(langs, scores.astype(np.float32), scripts, (usual + scores.min(0)) / 2)


def _word_scores(text: str, model: LanguageModel):
    """Start, end and language scores of each run of letters, its log probability
    in each language and whether any language uses its script."""
    letters = lower_letters(code_points(text))
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        none = np.zeros((0, len(model.languages)), np.float32)
        return starts, ends, none, none, np.zeros(0, bool)
    grams = model.gram_scores[trigram_slots(letters)]
    grams[letters == 0] = 0
    likely = np.add.reduceat(grams, starts)
    scores = likely - likely.max(1, keepdims=True)
    fits = model.scripts[script_of(letters[starts])]
    used = fits.any(1)
    fits |= ~used[:, None]  # a script no language uses says nothing
    return starts, ends, np.where(fits, scores, -1000).astype(np.float32), likely, used


def _fitting(model: LanguageModel, lang: np.ndarray, size: np.ndarray, likely: np.ndarray,
             used: np.ndarray) -> np.ndarray:
    """Whether each word is in a script that is used and in a span that fits its language."""
    new = np.flatnonzero(np.diff(lang, prepend=-1))
    above = (likely[np.arange(len(lang)), lang] - model.least_fit[lang] * size) * used
    return used & np.repeat(np.add.reduceat(above, new) >= 0, np.diff(np.append(new, len(lang))))


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def _label(model: LanguageModel | None, penalty: float, keep: list[str], reject: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in _chunks([t or "" for t in batch["text"]]):
                # Each chunk leaves at once, so that a batch's results never pile up.
                out = label(texts)
                yield batch.iloc[done:done + len(texts)][keep].assign(
                    lang_pred=[x[0] for x in out], score=[x[1] for x in out], spans=[x[2] for x in out])
                done += len(texts)

    def label(texts: list[str]) -> list[tuple[str, float, list]]:
        if not model:
            return [("und", 0.0, [])] * len(texts)
        # Texts are scored together, parted by a character that is no letter.
        sizes = np.array([len(t) + 1 for t in texts])
        offset = np.cumsum(sizes) - sizes
        starts, ends, scores, likely, used = _word_scores("\n".join(texts), model)
        bounds = np.searchsorted(starts, np.append(offset, sizes.sum()))
        state = viterbi(scores, np.diff(bounds), change)
        out = []
        for k, at in enumerate(offset):
            s = slice(bounds[k], bounds[k + 1])
            lang, a, b = state[s], starts[s] - at, ends[s] - at
            if not len(lang):
                out.append(("und", 0.0, []))
                continue
            counted = (b - a) * _fitting(model, lang, b - a, likely[s], used[s]) if reject else b - a
            share = np.bincount(lang, counted, count) / (b - a).sum()
            new = np.flatnonzero(np.diff(lang, prepend=-1))
            spans = [{"start": int(x), "end": int(y), "lang": model.languages[z]}
                     for x, y, z in zip(a[new], b[np.append(new[1:], len(b)) - 1], lang[new])]
            found = "und" if reject and share.sum() < 0.5 else model.languages[share.argmax()]
            out.append((found, float(share.max()), spans))
        return out

    count = len(model.languages) if model else 0
    change = -penalty * (1 - np.eye(count))
    return run


def identify(docs: DataFrame, labelled: DataFrame, keep: list[str] | None = None,
             penalty: float = 12.0, sample: int = 2000, reject: bool = False) -> DataFrame:
    """Language of every text of ``docs``, learned from ``labelled`` (text, lang).

    Returns the columns ``keep`` (doc_id by default), lang_pred, score (share
    of letters in that language, 0 to 1) and spans (start, end, lang; code
    points).  Texts that are null or have no letter get ``und``, 0 and no
    spans, as does every text when nothing is labelled.  On a tie the first
    language by name wins.  With ``reject``, letters that fit no learned language
    count for none, and texts that are mostly such letters get ``und``.
    """
    ship_package(docs.sparkSession)
    keep = keep or ["doc_id"]
    source = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInPandas(
        tidy(_label(train(labelled, sample), penalty, keep, reject)),
        f"{schema}, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")


def hashed_fold(doc_id: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
