"""Toxicity by a weighted lexicon, matched in disguise.

Texts are folded before matching: letters of other alphabets, digits and
signs that imitate a letter become that letter.  One pass of an Aho-Corasick
automaton finds all terms; a term counts at the start of a word, outside the
exception phrases.  A term's weight is the logarithm of how much more often
toxic texts use it.  The sum of weights is set against the number expected
of a toxic text of that length, so a chance match in a long text weighs
little and the same match in a short one a lot.

The lexicon is learned from labelled texts: word beginnings that are frequent
in toxic texts and rare in others, taken one by one while each marks enough
toxic texts that few earlier ones do.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.chars import code_points, folded_table, lower_letters
from tierline.llm.words import shingle_set
from tierline.session import ship_package

#: Characters of other alphabets, digits and signs, and the letter they imitate.
LOOKALIKES = (
    ("аαɑ4@", "a"), ("Вв8", "b"), ("сϲСς", "c"), ("еєЕΕ3", "e"), ("һНΗ", "h"), ("іιΙІ1!|", "i"),
    ("јЈ", "j"), ("кκКΚ", "k"), ("ӏ", "l"), ("МΜм", "m"), ("пηΝ", "n"), ("оοσОΟ0", "o"), ("рρРΡ", "p"),
    ("ѕЅ5$", "s"), ("тτТΤ7", "t"), ("υц", "u"), ("νѵ", "v"), ("ѡω", "w"), ("хχХΧ", "x"), ("уγУΥ", "y"),
)
#: Phrases in which a term of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "class clown", "loser bracket")
STEM_LENGTHS = range(4, 11)


@dataclass
class Lexicon:
    weights: dict[str, float]
    start: float = -5.0   # logit of a text without words
    rate: float = 0.0     # terms per word expected of a toxic text


def fold(text: str) -> str:
    """``text`` with each character replaced by a lower-case letter or a blank."""
    points = code_points(text)
    folded = folded_table(LOOKALIKES)[np.minimum(points, 0xFFFF)]
    return np.where(points > 0xFFFF, 32, folded).astype(np.uint32).tobytes().decode("utf-32-le")


def _stems(text: str) -> Counter[str]:
    """How often each beginning of a word occurs."""
    out: Counter[str] = Counter()
    for word, n in Counter(fold(text).split()).items():
        for size in STEM_LENGTHS:
            if size <= len(word):
                out[word[:size]] += n
    return out


def _first_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        least = [int(s[0].view(np.int64)) if len(s := shingle_set(t, 5)) else 0 for t in b["text"]]
        yield b.assign(key=least, words=[len(t.split()) for t in b["text"]])


def _toxic_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        found = [_stems(t) for t in b["text"]]
        yield pd.DataFrame({"key": b["key"], "stems": [list(f) for f in found],
                            "counts": [list(f.values()) for f in found]})


def _clean_counts(wanted: set[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            total: Counter[str] = Counter()
            for t in b["text"]:
                total.update({s: n for s, n in _stems(t).items() if s in wanted})
            yield pd.DataFrame({"stem": list(total), "n": list(total.values())}).astype({"n": "int64"})
    return run


def learn(labelled: DataFrame, sample: int = 20000, candidates: int = 20000,
          least_ratio: float = 15.0, least_share: float = 0.02, cover: int = 3,
          caution: float = 2.0) -> Lexicon:
    """A lexicon from labelled texts (text, toxic); empty when there are no toxic ones.

    About ``sample`` texts at most are read, chosen by a hash of the text;
    copies and most near copies, which share their smallest shingle hash,
    count once.  A term enters when toxic texts use it ``least_ratio`` times
    as often as others and it marks at least ``least_share`` of the toxic
    texts among those that fewer than ``cover`` earlier terms mark.
    ``caution`` is evidence asked beyond even odds, to spare clean texts with
    one chance match.  Only the ``candidates`` terms that most toxic texts use
    are considered.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("text is not null and toxic is not null").select("text", "toxic")
    share = min(1.0, sample / max(known.count(), 1))
    rows = (known.select("text", F.col("toxic").cast("int").alias("toxic"))
            .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
            .mapInPandas(_first_shingles, "text string, toxic int, key long, words long")
            .dropDuplicates(["key"]).cache())
    size = {r.toxic: (r.n, max(r.words or 0, 1)) for r in rows.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("n"), F.sum("words").alias("words")).collect()}
    (n_bad, bad_words), (n_good, good_words) = size.get(1, (0, 1)), size.get(0, (0, 1))
    least = max(3, least_share * n_bad)
    stems = (rows.where("toxic = 1").mapInPandas(
        _toxic_stems, "key long, stems array<string>, counts array<int>")
        .select("key", F.explode(F.arrays_zip("stems", "counts")).alias("s"))
        .select("key", F.col("s.stems").alias("stem"), F.col("s.counts").alias("n")))
    frequent = stems.groupBy("stem").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"))
    bad = {r.stem: r.n for r in frequent.where(F.col("texts") >= least)
           .orderBy(F.desc("texts"), "stem").limit(candidates).collect()}
    good = {r.stem: r.n for r in rows.where("toxic = 0").mapInPandas(
        _clean_counts(set(bad)), "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n")).collect()}
    ratio = {s: ((n + 0.5) / bad_words) / ((good.get(s, 0) + 0.5) / good_words) for s, n in bad.items()}
    ratio = {s: r for s, r in ratio.items() if r >= least_ratio}
    marks: dict[str, set[int]] = {}
    for r in stems.where(F.col("stem").isin(list(ratio))).select("stem", "key").collect() if ratio else []:
        marks.setdefault(r.stem, set()).add(r.key)
    rows.unpersist()
    chosen: dict[str, float] = {}
    marked: Counter[int] = Counter()
    while marks:
        new = {t: sum(marked[k] < cover for k in keys) for t, keys in marks.items()}
        best = max(sorted(new), key=lambda t: (new[t] * math.log(ratio[t]), len(t)))
        if new[best] < least:
            break
        chosen[best] = math.log(ratio[best])
        marked.update(marks[best])
        # A beginning of the chosen term, or a longer form of it, would count it twice.
        marks = {t: k for t, k in marks.items() if not (t.startswith(best) or best.startswith(t))}
    rate = sum(bad[t] for t in chosen) / bad_words
    return Lexicon(chosen, math.log((n_bad + 0.5) / (n_good + 0.5)) - caution, rate / 2)


def _score(lexicon: Lexicon, exceptions: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = ahocorasick.Automaton()
        for phrase, weight in [*lexicon.weights.items(), *((p, None) for p in exceptions)]:
            machine.add_word(phrase, (len(phrase), weight))
        machine.make_automaton()
        for batch in batches:
            out = [_one(machine, text or "", lexicon) for text in batch["text"]]
            yield batch.drop(columns="text").assign(score=[x[0] for x in out], n_terms=[x[1] for x in out])
    return run


def _one(machine, text: str, lexicon: Lexicon) -> tuple[float, int]:
    hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in machine.iter(fold(text))]
    terms = []
    if hits:
        letter = lower_letters(code_points(text)) > 0
        hits = [h for h in hits if not h[0] or not letter[h[0] - 1]]
        spared = [h for h in hits if h[2] is None]
        terms = [h[2] for h in hits if h[2] is not None
                 and not any(s[0] <= h[0] and h[1] <= s[1] for s in spared)]
    x = lexicon.start + sum(terms) - lexicon.rate * len(text.split())
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x)))), len(terms)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str] | None = None,
                   exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """Score of every text: the columns ``keep`` (doc_id by default), score
    (0 to 1; 0.5 and more is toxic) and n_terms (terms found).

    Texts that are null or empty get the score of a text without terms.
    """
    ship_package(docs.sparkSession)
    source = docs.select(*(keep or ["doc_id"]), "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema
                       if f.name != "text")
    return source.mapInPandas(_score(lexicon, exceptions), f"{schema}, score double, n_terms int")
