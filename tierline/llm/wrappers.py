"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a stream of text slots, each named by the elements around
it, with runs of the same slot joined.  Pages of a host come from few
templates, so few different streams remain; they are aligned one after
another into wrappers, regular expressions without alternatives (as in
RoadRunner): slots that some pages lack become optional, slots that repeat
become repeated groups, and the rest are required text.  Pages with an article
element and pages without one are different templates, each with a wrapper of
its own.

The wrapper says which slots hold the article, and every page is cut by it.
Where an article element marks them, these are its slots.  Elsewhere the slots
whose text changes from page to page are the article's, and the element around
the required ones is where it stands: text that never changes belongs to the
article inside that element and to the template outside it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.store import written
from tierline.session import ship_package

MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+""")
#: Elements may be open inside each other up to this depth, as in browsers; deeper ones lie side by side.
DEPTH = 512
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is code or text that browsers do not show as such.
RAW = ("script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object")
#: Elements that stand inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open paragraph, and elements that end an open one of their own kind.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form
    h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul""".split())
ENDS_ITSELF = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
               "th": ("tr", "table"), "option": ("select",)}
#: Elements that hold the article.
ARTICLE = ("article", "main")
IN_ARTICLE = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)")
#: Elements that hold a block of text rather than a whole article.
TEXT_BLOCKS = frozenset("""p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption
    table caption thead tbody tr td th""".split())
#: Elements and names that mark what is not the article.
OTHER_ELEMENTS = frozenset("head nav footer aside form button select menu dialog".split())
_MARKS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|"
          r"masthead|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login|comments?|replies|"
          r"respond|disqus|shar(?:e|es|ing)|social|related|recommended|widgets?|pagination|complementary|contentinfo)")
#: Words that join a mark without changing what it says, before it and after it.
_BEFORE = r"(?:site|main|global|top|bottom|primary|secondary|left|right|mobile|desktop|user|post|wp|google|div|gpt|sub)"
_AFTER = (r"(?:content|body|text|title|list|items?|links?|buttons?|btn|icons?|bar|box|block|area|section|region|container|"
          r"wrapper|wrap|inner|outer|holder|panel|form|field|label|slot|unit|image|logo|posts|articles|stories|info|warning|"
          r"success|danger|error|dialog|overlay|next|previous|prev|toggle|group|row|column|message|meta|author|reply|"
          r"thread|x)")
#: Whole names only: "site-footer" marks a footer, "has-sidebar" says something about the page.
OTHER_NAMES = re.compile(rf"(?:^|\s)[_-]*(?:{_BEFORE}[_-]+)*{_MARKS}(?:[_-]+(?:{_MARKS}|{_BEFORE}|{_AFTER}))*[_-]*(?:$|\s)",
                         re.IGNORECASE)


def slots(page: str) -> list[tuple[str, str]]:
    """(path, text) of each block of text, in page order.

    The path names the open elements, with their class, id and role.  Elements
    that are never closed end where HTML ends them, and a tag that is never
    closed ends with the page.  An article or main element
    begins with an empty block, so that one without text is seen too.
    """
    out: list[tuple[str, list[str]]] = []
    stack: list[tuple[str, str]] = []
    paths: dict[str, str] = {}  # one string for all blocks of a path
    new, at = True, 0

    def path() -> str:
        joined = "/".join(s[1] for s in stack)
        return paths.setdefault(joined, joined)

    def add(text: str) -> None:
        nonlocal new
        if not text:
            return
        if new and text.strip():
            out.append((path(), []))
            new = False
        if not new:
            out[-1][1].append(text)

    def close(name: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == name:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    def after(text: str, start: int) -> int:
        found = page.find(text, start)
        return found + len(text) if found >= 0 else len(page)

    while match := MARKUP.search(page, at):
        add(page[at:match.start()])
        name, closing = (match[3] or "").lower(), match[2]
        if not name:
            at = after("-->", match.start() + 2) if match[1] else after(">", match.end())
            continue
        # A quote that is never closed does not hide the tag's end.
        end = ATTRIBUTES.match(page, match.end()).end()
        attributes, at = page[match.end():end], after(">", end)
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                add(" ")
            continue
        new = True
        if closing:
            close(name)
            continue
        if name in ENDS_PARAGRAPH:
            close("p", ("article", "section", "div", "td", "li", "blockquote", "table"))
        if name in ENDS_ITSELF:
            close(name, ENDS_ITSELF[name])
        if name not in VOID and not attributes.endswith("/"):
            named = " ".join(filter(None, (a or b or c for a, b, c in NAMES.findall(attributes))))
            del stack[DEPTH - 1:]
            stack.append((name, f"{name}.{re.sub(r'[0-9/]+', '', named)}" if named else name))
            if name in ARTICLE:
                out.append((path(), []))
    add(page[at:])
    return [(path, " ".join(html.unescape("".join(parts)).split())) for path, parts in out]


def host_of(url: str) -> Column:
    """Host name of an address without a leading ``www.`` or ``m.``; '' for none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.coalesce(F.regexp_replace(host, r"^(?:www|m)\.", ""), F.lit(""))


def _streams(least_pages: int):
    """Distinct slot streams of each host in a batch.

    Each slot outside articles comes with its least and greatest text and with
    up to ``least_pages`` different pages that have it, as the least of their digests.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _batch_streams(batch, least_pages)
    return run


def _batch_streams(batch: pd.DataFrame, least_pages: int) -> pd.DataFrame:
    found: dict[tuple[str, int, str], list] = {}
    for host, page in zip(batch["host"], batch["html"]):
        stream: list[str] = []
        marks: dict[str, tuple[int, int]] = {}
        blocks = slots(page or "")
        template = template_of(blocks)
        blocks = [(p, t) for p, t in blocks if t]
        for path, text in blocks:
            if stream and stream[-1].rstrip("+") == path:
                stream[-1] = path + "+"
            else:
                stream.append(path)
            if not IN_ARTICLE.search(path):
                m, (low, high) = crc32(text.encode()), marks.get(path, (1 << 32, -1))
                marks[path] = (min(low, m), max(high, m))
        known = found.setdefault((host, template, "\n".join(stream)), [0, {}, set()])
        known[0] += 1
        known[2].add(int.from_bytes(blake2b(repr(blocks).encode(), digest_size=7).digest()))
        for path, (low, high) in marks.items():
            a, b = known[1].get(path, (1 << 32, -1))
            known[1][path] = (min(a, low), max(b, high))
    rows = [(*key, n, p, *m, sorted(seen)[:least_pages]) for key, (n, marks, seen) in found.items()
            for p, m in (marks or {"": (0, 0)}).items()]
    return pd.DataFrame(rows, columns=["host", "template", "stream", "pages", "path", "low", "high", "seen"])


def align(wrapper: list[tuple[str, bool, bool]], stream: list[tuple[str, bool, bool]]) -> list:
    """Join two wrappers of (path, repeated, optional): what only one has becomes optional."""
    out = []
    match = SequenceMatcher(None, [w[0] for w in wrapper], [s[0] for s in stream], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            out += [(p, r or r2, o or o2) for (p, r, o), (_, r2, o2) in zip(wrapper[a:b], stream[c:d])]
        else:
            out += [(p, r, True) for p, r, _ in wrapper[a:b] + stream[c:d]]
    return out


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """One wrapper, as text, from the wrappers or streams of a group."""
    wrapper = None
    for text in group.sort_values(["pages", "stream"], ascending=[False, True])["stream"]:
        stream = [(s.rstrip("+?"), "+" in s[-2:], s.endswith("?")) for s in text.split("\n") if s]
        wrapper = stream if wrapper is None else align(wrapper, stream)
    text = "\n".join(p + "+" * r + "?" * o for p, r, o in wrapper)
    return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [group["template"].iloc[0]],
                         "stream": [text], "pages": [group["pages"].sum()]})


@lru_cache(1 << 16)
def is_other(path: str, lone: bool = False) -> bool:
    """Whether an element on the path marks menus, adverts and the like.

    Names of the whole page's elements say nothing, nor do those of a ``lone``
    article and of what stands around it.
    """
    steps = [s.partition(".") for s in path.split("/")]
    inside = [i for i, s in enumerate(steps) if s[0] in ARTICLE]
    named = steps[inside[-1] + 1:] if lone and inside else steps
    return (any(s[0] in OTHER_ELEMENTS or (s[0] == "header" and not inside) for s in steps)
            or any(s[2] and s[0] not in ("html", "body", "main") and OTHER_NAMES.search(s[2]) for s in named))


def template_of(blocks: list[tuple[str, str]]) -> int:
    """Which kind of template a page has: one of the three below.

    Articles named as comments, teasers and the like do not count, unless the
    page has no other text in such elements and only one article.
    """
    inside = {p for p, _ in blocks if IN_ARTICLE.search(p)}
    clear = {p for p in inside if not is_other(p)}
    articles = sum(not t and p.rpartition("/")[2].partition(".")[0] == "article" for p, t in blocks)
    if articles > 1 or any(t and p in clear for p, t in blocks):
        return MARKED if clear else PLAIN
    return LONE if any(not is_other(p, lone=True) for p in inside) else PLAIN


#: Templates without an article element, with clear ones, and with a single one of a misleading name.
PLAIN, MARKED, LONE = range(3)


def element_around(paths: list[str]) -> str:
    """The innermost element that holds all paths; '' if that is the whole page."""
    common = commonprefix([p.split("/") for p in paths])
    while common and common[-1].partition(".")[0] in TEXT_BLOCKS:
        common = common[:-1]
    return "" if not common or common[-1].partition(".")[0] in ("html", "body") else "/".join(common)


def article_slots(wrapper: str, template: int, fixed: set[str]) -> list[str]:
    """Paths of the wrapper's slots that hold the article.

    ``fixed`` names the slots outside article elements whose text never changes.
    """
    slots = [(s.rstrip("+?"), s.endswith("?")) for s in wrapper.split("\n") if s]
    if template != PLAIN:
        return list(dict.fromkeys(p for p, _ in slots if IN_ARTICLE.search(p) and not is_other(p, template == LONE)))
    free = [(p, optional) for p, optional in slots if not is_other(p)]
    changing = [(p, optional) for p, optional in free if p not in fixed] or free
    around = element_around([p for p, optional in changing if not optional] or [p for p, _ in changing])
    wanted = {p for p, _ in changing}
    return list(dict.fromkeys(p for p, _ in free if p in wanted or (around and f"{p}/".startswith(f"{around}/"))))


def infer_wrappers(pages: DataFrame, fan_in: int = 64, least_pages: int = 2) -> DataFrame:
    """(host, template, wrapper, article) for the hosts and templates of ``pages`` (host, html).

    ``wrapper`` lists the slots in order, ``+`` for repeated and ``?`` for
    optional ones; ``article`` holds the paths of the main text.  A text outside
    articles never changes when at least ``least_pages`` different pages all
    have it; copies of a page count once.  Equal streams are joined before they
    travel, and a host's streams are aligned in a tree of groups of about
    ``fan_in``, so a host with very many of them stays spread out.
    """
    found = written(pages.select("host", "html").mapInPandas(_streams(least_pages), (
        "host string, template int, stream string, pages long, path string, low long, high long, seen array<long>")),
        "slot-streams")
    fixed = (found.where("path <> ''").select("host", "path", "low", "high", F.explode("seen").alias("page"))
             .groupBy("host", "path", "page").agg(F.min("low").alias("low"), F.max("high").alias("high"))
             .groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.min("low").alias("low"),
                                          F.max("high").alias("high"))
             .where((F.col("low") == F.col("high")) & (F.col("pages") >= least_pages))
             .groupBy("host").agg(F.collect_list("path").alias("fixed")))
    key = ["host", "template"]
    # Every slot of a stream repeats the stream's number of pages in its batch.
    merged = written(found.groupBy(*key, "stream", "path").agg(F.sum("pages").alias("pages"))
                     .groupBy(*key, "stream").agg(F.max("pages").alias("pages")), "distinct-streams")
    most = merged.groupBy(*key).count().agg(F.max("count")).first()[0] or 0
    while most > 0:
        most = -(-most // fan_in) if most > fan_in else 0
        merged = (merged.withColumn("part", F.pmod(F.xxhash64("stream"), F.lit(max(1, most))))
                  .groupBy(*key, "part").applyInPandas(_merge, "host string, template int, stream string, pages long"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"host": b["host"], "template": b["template"], "wrapper": b["stream"], "article": [
                article_slots(w, t, set(f) if f is not None else set())
                for w, t, f in zip(b["stream"], b["template"], b["fixed"])]})

    return written(merged.join(fixed, "host", "left").mapInPandas(
        choose, "host string, template int, wrapper string, article array<string>"), "wrappers")


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for page, articles in zip(batch["html"], batch["articles"]):
            blocks = slots(page or "")
            template = template_of(blocks)
            wanted = {p for a in articles if a["template"] == template for p in a["article"]}
            texts.append("\n".join(t for p, t in blocks if t and p in wanted))
        yield batch[["page_id", "url"]].assign(text=texts, n_chars=np.array([len(t) for t in texts], np.int64))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html.  Blocks are joined by a line feed;
    inside a block white space is one space.  Null and empty pages, and pages
    without an article, give an empty text.  Pages without a readable host are
    treated as one host.
    """
    ship_package(pages.sparkSession)
    source = pages.select("page_id", "url", "html").withColumn("host", host_of("url"))
    articles = infer_wrappers(source).groupBy("host").agg(F.collect_list(F.struct("template", "article")).alias("articles"))
    return source.join(articles, "host").select("page_id", "url", "html", "articles").mapInPandas(
        _extract, "page_id long, url string, text string, n_chars long")
