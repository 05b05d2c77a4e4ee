"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

Three patterns find assignments to secret-looking names, access key ids and
long hexadecimal runs.  A linear-chain conditional random field then tags the
words of each text as beginning, inside or outside a secret, from the word's
shape, the shapes beside it and a feature of the whole text; the Viterbi
algorithm finds the best tags.  The field learns from texts in which the
patterns mark the secrets, so it finds secrets of the same look that the
patterns miss, such as a key in a longer code.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.chars import code_points
from tierline.llm.sequences import viterbi
from tierline.llm.store import pieces, tidy
from tierline.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A name or opening signs in front of a secret, and signs that close a word.
NAME = re.compile(r"""[^\w\s]*(?:[A-Za-z_-]+["']?[:=]+)?["'(<\[{]*""")
VALUE_END = r"""[\s"'`<>,;&)\]}]"""
CLOSING = "\"'`,;:.)]}>"
#: The fixed patterns; words that the field tags; values that go on after an assignment's pattern.
KINDS = ("assign", "access", "hex", "tagged", "rest")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Words on either side of a secret that training sees, and words per background sample.
AROUND, WINDOW = 6, 16
#: Secrets of one text that training looks at, spread over the text.
SECRETS_SEEN = 64
CHUNK = 1 << 20


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, by start, then in the order of KINDS."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def value_spans(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves stand, without the names they are assigned to."""
    return sorted([m.span(2) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
                  + [m.span() for p in (ACCESS, HEX) for m in p.finditer(text)])


def _classes() -> np.ndarray:
    """Kind of each ASCII character: blank, lower case, upper case, digit or other sign."""
    out = np.full(129, 4, np.int8)
    out[128] = 1  # letters and signs beyond ASCII read as letters
    out[[32, 9, 10, 11, 12, 13]] = 0
    out[97:123], out[65:91], out[48:58] = 1, 2, 3
    return out


_CLASS = _classes()
_CAPITALS = {c: c - 32 for c in range(97, 123)}


def word_shapes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and shape of each word.

    The shape joins the length (by doubling), the share of digits, of capitals
    and of changes between letters and digits, and whether a sign that assigns
    a value ends the word.
    """
    points = code_points(text)
    kind = np.zeros(len(points) + 2, np.int8)
    kind[1:-1] = _CLASS[np.minimum(points, 128)]
    gap = kind == 0
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, starts
    kind = kind[1:-1]
    size = ends - starts

    def level(mask: np.ndarray) -> np.ndarray:
        share = np.add.reduceat(mask.astype(np.int32), starts) / size
        return (share > 0).astype(int) + (share > 0.25) + (share > 0.6)

    digit = kind == 3
    change = np.zeros(len(kind), bool)
    change[1:] = (digit[1:] != digit[:-1]) & (kind[1:] % 4 > 0) & (kind[:-1] % 4 > 0)
    last = points[ends - 1]
    shape = np.clip(np.log2(size).astype(int), 0, 7)
    for part in (digit, kind == 2, change):
        shape = shape * 4 + level(part)
    return starts, ends, shape * 2 + ((last == 61) | (last == 58))


def _features(shape: np.ndarray, before: np.ndarray, after: np.ndarray,
              coded: np.ndarray) -> list[np.ndarray]:
    """Feature numbers of each word, one list for each of FEATURE_SIZES."""
    size, digits, capitals, changes = shape // 128, shape // 32 % 4, shape // 8 % 4, shape // 2 % 4
    return [size * 4 + digits, size * 4 + changes, capitals,
            before // 32 % 4 * 2 + before % 2, after // 32 % 4 * 2 + after % 2, coded]


FEATURE_SIZES = (32, 32, 4, 8, 8, 2)


@dataclass
class SecretModel:
    """Weight of each feature for each tag, and of each change from tag to tag."""
    weights: list[np.ndarray]
    change: np.ndarray

    def scores(self, *shapes: np.ndarray) -> np.ndarray:
        return sum(w[f] for w, f in zip(self.weights, _features(*shapes)))


def _neighbours(shape: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shapes before and after each word; a text's ends count as shape 0."""
    before, after = np.roll(shape, 1), np.roll(shape, -1)
    before[first] = 0
    after[first - 1] = 0
    return before, after


def _is_coded(shape: np.ndarray) -> int:
    """Whether most words of a text hold digits or signs, as in logs and code."""
    return int(len(shape) > 0 and (shape // 32 % 4 > 0).mean() > 0.3)


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Training windows: around each marked secret, and one of each text's others."""
    for batch in batches:
        out = []
        for text in batch["text"]:
            starts, ends, shape = word_shapes(text)
            if not len(shape):
                continue
            tag = np.zeros(len(shape), np.int8)
            for a, b in value_spans(text):
                i, j = np.searchsorted(ends, a, "right"), np.searchsorted(starts, b)
                tag[i:j] = np.where(tag[i:j] == OUTSIDE, INSIDE, tag[i:j])
                tag[i] = BEGIN if i == 0 or tag[i - 1] == OUTSIDE else tag[i]
            before, after = _neighbours(shape, np.array([0]))
            marked = np.flatnonzero(tag == BEGIN)
            marked = marked[::-(-len(marked) // SECRETS_SEEN) or 1]
            spans = [(max(0, m - AROUND), 1.0) for m in marked]
            free = [a for a in range(0, len(shape), WINDOW) if not tag[a:a + WINDOW].any()]
            if free:  # one window stands for all
                spans.append((free[len(text) % len(free)], float(len(free))))
            # The same windows in capitals and without neighbours, so that the field
            # learns to know a secret by itself and in either case.
            capitals, alone = word_shapes(text.translate(_CAPITALS))[2], np.zeros_like(shape)
            for a, weight in spans:
                s = slice(a, a + WINDOW)
                for seen in ((shape, before, after), (shape, alone, alone), (capitals, alone, alone)):
                    out.append((*(x[s].tolist() for x in seen), _is_coded(shape), tag[s].tolist(), weight))
        yield pd.DataFrame(out, columns=["shape", "before", "after", "coded", "tag", "weight"])


def fit(rows: pd.DataFrame, rounds: int = 80, pull: float = 1e-6, step: float = 0.3) -> SecretModel:
    """Maximum-likelihood weights of the field, by gradient steps with momentum (Adam)."""
    n = len(rows)
    size = rows["shape"].map(len).to_numpy()
    grid = np.arange(WINDOW) < size[:, None]

    def padded(name: str) -> np.ndarray:
        out = np.zeros((n, WINDOW), int)
        out[grid] = np.concatenate([np.asarray(x, int) for x in rows[name]])
        return out

    shape, before, after, tag = (padded(c) for c in ("shape", "before", "after", "tag"))
    coded = np.repeat(rows["coded"].to_numpy()[:, None], WINDOW, 1)
    weight = np.minimum(rows["weight"].to_numpy(), 20)[:, None] * grid
    weight = weight / weight[:, :1].sum()
    tables = [np.zeros((n, 3)) for n in (*FEATURE_SIZES, 3)]
    m1, m2 = [np.zeros_like(t) for t in tables], [np.zeros_like(t) for t in tables]
    index = _features(shape, before, after, coded)
    truth = np.eye(3)[tag]
    for at in range(1, rounds + 1):
        score = sum(t[i] for t, i in zip(tables, index))
        change = np.exp(tables[-1])
        e = np.exp(score - score.max(-1, keepdims=True))
        left, right = np.zeros_like(e), np.ones_like(e)
        left[:, 0] = e[:, 0] / e[:, 0].sum(-1, keepdims=True)
        for t in range(1, WINDOW):
            x = (left[:, t - 1] @ change) * e[:, t]
            left[:, t] = x / x.sum(-1, keepdims=True)
        for t in range(WINDOW - 2, -1, -1):
            x = (right[:, t + 1] * e[:, t + 1]) @ change.T
            right[:, t] = np.where(grid[:, t + 1, None], x / x.sum(-1, keepdims=True), 1.0)
        belief = left * right
        belief /= belief.sum(-1, keepdims=True)
        miss = (truth - belief) * weight[..., None]
        pair = left[:, :-1, :, None] * change * (e * right)[:, 1:, None, :]
        pair /= pair.sum((-1, -2), keepdims=True)
        seen = truth[:, :-1, :, None] * truth[:, 1:, None, :]
        slopes = [np.stack([np.bincount(i.ravel(), miss[..., s].ravel(), len(t)) for s in range(3)], 1)
                  for t, i in zip(tables, index)]
        slopes.append(((seen - pair) * weight[:, 1:, None, None]).sum((0, 1)))
        for t, g, a, b in zip(tables, slopes, m1, m2):
            g = g - pull * t
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            t += step * (a / (1 - 0.9 ** at)) / (np.sqrt(b / (1 - 0.99 ** at)) + 1e-9)
    return SecretModel([t.astype(np.float32) for t in tables[:-1]], tables[-1])


def train(docs: DataFrame, sample: int = 1500) -> SecretModel | None:
    """Fit the field on about ``sample`` texts at most, half of them with pattern matches.

    Texts are chosen by a hash, equal ones once, and each gives at most
    ``SECRETS_SEEN`` + 1 windows of words.  None when no text has a match.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("text is not null").select("text").withColumn(
        "marked", F.col("text").rlike(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"))
    sizes = {r.marked: r["count"] for r in texts.groupBy("marked").count().collect()}
    if not sizes.get(True):
        return None
    share = F.when(F.col("marked"), sample / 2 / sizes[True]).otherwise(
        sample / 2 / max(sizes.get(False, 0), 1))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    rows = chosen.select("text").distinct().mapInPandas(_windows, (
        "shape array<int>, before array<int>, after array<int>, coded int, tag array<int>, weight double"))
    rows = rows.toPandas()
    return fit(rows) if len(rows) else None


def _tagged(texts: list[str], model: SecretModel | None) -> list[list[tuple[int, int]]]:
    """Spans that the field finds in each text."""
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    if model is None:
        return out
    offset = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, ends, shape = word_shapes("\n".join(texts))
    bounds = np.searchsorted(starts, offset)
    sizes = np.diff(bounds)
    if not len(shape):
        return out
    before, after = _neighbours(shape, bounds[:-1][sizes > 0])
    coded = np.repeat([_is_coded(shape[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], sizes)
    tag = viterbi(model.scores(shape, before, after, coded), sizes, model.change)
    for i in np.flatnonzero(tag == BEGIN):
        k = np.searchsorted(bounds, i, "right") - 1
        j = i + 1
        while j < bounds[k + 1] and tag[j] == INSIDE:
            j += 1
        out[k].append((int(starts[i] - offset[k]), int(ends[j - 1] - offset[k])))
    return out


def _next_of(pattern: str, text: str):
    """Where ``pattern``, one character, next stands from a position on that never moves back."""
    search, at = re.compile(pattern).search, -1

    def find(start: int) -> int:
        nonlocal at
        if at < start:
            found = search(text, start)
            at = found.start() if found else len(text)
        return at
    return find


def rest_of_values(text: str) -> list[tuple[int, int, str]]:
    """Assignments whose value goes on after the signs that the pattern knows.

    A quoted value ends at its quote, any other at a blank or a closing sign.
    """
    out = []
    quotes = {q: _next_of(rf"[{q}\n]", text) for q in "\"'"}
    closing, sign = _next_of(VALUE_END, text), _next_of(r"[^\W_]", text)
    for m in ASSIGN.finditer(text):
        quote = quotes.get(text[m.start(2) - 1])
        end = quote(m.end()) if quote else len(text)
        if end == len(text) or text[end] == "\n":
            end = closing(m.end())
        if end - m.start(2) >= 6 and sign(m.end()) < end:
            out.append((m.start(), end, KINDS[4]))
    return out


class Covered:
    """Which parts of a text its pattern spans hold."""

    def __init__(self, base: list[tuple[int, int, str]]):
        self.base = base
        self.starts = [s[0] for s in base]
        self.reach = list(accumulate((s[1] for s in base), max))  # where the spans so far end

    def rest_of(self, text: str, a: int, b: int) -> tuple[int, int] | None:
        """The tagged span a to b, or None when the pattern spans hold all of its secret.

        Beside a pattern, the name before it and the signs that close the word
        are not part of the secret.
        """
        at = bisect_right(self.reach, a)  # the first span that ends after a
        if at == len(self.base) or self.starts[at] >= b:
            return a, b
        first, _, kind = self.base[at]
        name = NAME.match(text, a, max(a, first))
        a = max(a, first) if kind == KINDS[0] else name.end() if name else a
        b = a + len(text[a:b].rstrip(CLOSING))
        covered = a
        while at < len(self.base) and self.starts[at] <= covered < b:
            covered = max(covered, self.reach[at])
            at += 1
        closed = text[covered:covered + 1] in ("", '"', "'") or covered >= b
        return None if closed and not any(map(str.isalnum, text[covered:b])) else (a, b)


def find_spans(texts: list[str], model: SecretModel | None) -> list[list[tuple[int, int, str]]]:
    """Pattern spans of each text, the rest of cut values, and the field's spans beyond both."""
    out, part, size = [], [], 0
    for i, text in enumerate(texts):
        part.append(text)
        size += len(text)
        if size < CHUNK and i + 1 < len(texts):
            continue
        for t, more in zip(part, _tagged(part, model)):
            base = pattern_spans(t)
            rest = rest_of_values(t)
            known = sorted(base + rest, key=lambda s: (s[0], KINDS.index(s[2])))
            covered = Covered(known)
            more = [(*s, KINDS[3]) for a, b in more if (s := covered.rest_of(t, a, b))]
            out.append(sorted(base + rest + more, key=lambda s: (s[0], KINDS.index(s[2]))))
        part, size = [], 0
    return out


def _join(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def _scan(model: SecretModel | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for spans in find_spans([t or "" for t in batch["text"]], model):
                base = [s for s in spans if s[2] in KINDS[:3]]
                rows.append([sum(s[2] == k for s in base) for k in KINDS[:3]]
                            + [hashlib.sha256(_join(base).encode()).hexdigest(), _join(spans)])
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out
    return run


def scan(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Secrets of every text: doc_id, n_assign, n_access, n_hex, base_sha256 (of
    the pattern spans) and spans (all, as kind:start:end joined by commas).

    Positions count code points.  Texts that are null or empty have none.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(tidy(_scan(model)), (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"))


def redact(docs: DataFrame, model: SecretModel | None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; other columns stay."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pieces(batches):
            texts = batch["text"].to_list()
            for i, spans in enumerate(find_spans([t or "" for t in texts], model)):
                done, parts = 0, []
                for a, b, _ in spans:
                    if b > done:
                        parts += [texts[i][done:a], mark] if a >= done else []
                        done = b
                if parts:
                    texts[i] = "".join(parts) + texts[i][done:]
            yield batch.assign(text=texts)

    return docs.mapInPandas(tidy(run), docs.schema)
