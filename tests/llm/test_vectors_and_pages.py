"""Vector searches against brute force, state sequences and page texts."""

import itertools
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import inner_product, near_vectors, sequences, wrappers

SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors():
    """Made-up vectors: a dense group, a chain, copies, and rows that take no part."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 16))
    x[:40] = x[0] + 0.05 * rng.normal(size=(40, 16))
    for i in range(41, 60):
        x[i] = x[i - 1] + 0.08 * rng.normal(size=16)
    x[60] = x[61]
    rows = [(i, v.tolist(), None if i == 5 else i % 2) for i, v in enumerate(x)]
    return x, rows + [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1),
                      (203, [1.0] * 15 + [None], 1), (204, [], 1)]


def test_near_duplicate_vectors_match_brute_force(spark):
    x, rows = vectors()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([-1 if r[2] is None else r[2] for r in rows[:120]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)[:, None]
    np.fill_diagonal(near, False)
    root = np.arange(120)
    for _ in range(120):
        root = np.minimum(root, np.where(near, root, 999).min(1))
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), tables=60, block_rows=8).collect()}
    assert [got[i].n_links for i in range(120)] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(120)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 205))


@pytest.mark.parametrize("ranges", [None, 1, 3, 211])
def test_top_inner_products_match_brute_force(spark, monkeypatch, ranges):
    x, rows = vectors()
    if ranges:  # whatever number Spark makes of the number asked for
        kind = type(spark.range(1))
        deal = kind.repartitionByRange
        monkeypatch.setattr(kind, "repartitionByRange", lambda df, n, *keys: deal(df, ranges, *keys))
    whole = np.floor(256 * x).astype(int)
    got = inner_product.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0,
                                           block_rows=30, query_rows=5, head=4).collect()
    expected = set()
    for q in (i for i in range(201) if i % 10 == 0 and i < 120):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(120), -score)) if i != q and score[i] > -10**9]
        zero = [(0, 201)]  # the zero vector scores 0 with every query
        ranked = sorted([(-int(score[i]), int(i)) for i in best] + zero)[:5]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in got} == expected


def test_best_state_sequences(monkeypatch):
    monkeypatch.setattr(sequences, "PIECE", 3)
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(0, 8, 4)
        scores, change = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=(3, 3))
        found, at = sequences.viterbi(scores, lengths, change), 0
        for n in lengths.tolist():
            def value(path):
                return (sum(scores[at + i, s] for i, s in enumerate(path))
                        + sum(change[a, b] for a, b in zip(path, path[1:])))
            if n:
                best = max(map(value, itertools.product(range(3), repeat=n)))
                assert abs(value(found[at:at + n].tolist()) - best) < 1e-4
            at += n


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><p>Site</p></header><nav><ul><li><a href="/">Home</a><li>More</ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title {i}</h1><p>First&nbsp;&amp; <b>bold</b>{i}
text<p>Second {i}<br>line</p>{more}<form><label>Name</label></form><div class="comments"><p>Nice!</p></div></article>
<aside>Side</aside><footer>End</footer></body></html>"""


def test_page_texts(spark):
    rows = [(i, "https://www.site.example/a", PAGE.replace("{i}", str(i)).replace(
        "{more}", "<blockquote>Said</blockquote>" if i % 2 else "")) for i in range(8)]
    rows += [(90, None, None), (91, "x", ""), (92, "https://bare.example", "<p>Only &lt;this&gt;"),
             (93, "https://bare.example", "<p>Open <a href='"), (94, None, "<nav>Menu</nav>")]
    got = {r.page_id: r for r in wrappers.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert got[2].text == "Title 2\nFirst & bold2 text\nSecond 2 line"
    assert got[3].text == "Title 3\nFirst & bold3 text\nSecond 3 line\nSaid"
    assert got[92].text == "Only <this>" and got[92].n_chars == 11
    assert [got[i].text for i in (90, 91, 94)] == ["", "", ""]


def page_texts(spark, pages):
    """Texts of pages, given as (url, html), in their order."""
    rows = [(i, *p) for i, p in enumerate(pages)]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in got.orderBy("page_id").collect()]


def test_pages_of_one_host_with_and_without_article_element(spark):
    forms = ["<body><p>Site</p><article><p>Story {}</p></article>", "<body><div class='post'><p>Post {}</p></div>",
             "<body><p>Site</p><article></article>"]
    for url in ("https://two.example/a", None):
        got = page_texts(spark, [(url, forms[i % 3].format(i)) for i in range(9)])
        assert got == [("Story {}", "Post {}", "")[i % 3].format(i) for i in range(9)]


def test_constant_text_of_articles_and_copied_pages_stays(spark):
    article = "<body><p>Site</p><article><h2>Summary</h2><p>Story {}</p></article>"
    post = "<body><p>Site</p><div class='post'><h2>Post {}</h2></div>"
    pages = [("https://a.example/", article.format(i)) for i in range(6)]
    pages += [("https://copied.example/", post.format(1))] * 6
    pages += [("https://posts.example/", post.format(i)) for i in range(6)]
    got = page_texts(spark, pages)
    assert got[:6] == [f"Summary\nStory {i}" for i in range(6)]
    assert got[6:12] == ["Site\nPost 1"] * 6
    assert got[12:] == [f"Post {i}" for i in range(6)]


def test_the_wrapper_shows_where_the_article_stands(spark):
    """Made-up posts: a heading that never changes belongs to the post, the same text outside does not.

    Notes that only some pages have do not widen the article's place.
    """
    post = "<body><p>Site</p><div class='post'><h2>Summary</h2><p>Story {0}</p><p>More {0}</p></div><div class='x'><p>Print</p></div>"
    note = "<div class='note'><p>Note {0}</p></div>"
    pages = [("https://posts.example/", (post + note * (i % 2)).format(i)) for i in range(6)]
    assert page_texts(spark, pages) == [f"Summary\nStory {i}\nMore {i}" + f"\nNote {i}" * (i % 2) for i in range(6)]


def test_many_streams_of_one_host_are_aligned_in_a_tree(spark):
    tags = ["h1", "h2", "h3", "pre", "blockquote"]
    pages = [("https://many.example/", "<body><p>Site</p><div class='post'><p>Story {0}</p>{1}</div>".format(
        i, "".join(f"<{t}>{t} {i}</{t}>" for n, t in enumerate(tags) if i >> n & 1))) for i in range(32)]
    rows = spark.createDataFrame([("many", html) for _, html in pages], "host string, html string")
    wanted = {f"body/div.post/{t}" for t in [*tags, "p"]}
    for fan_in in (2, 5, 64):
        found = wrappers.infer_wrappers(rows, fan_in).collect()
        assert len(found) == 1 and set(found[0].article) == wanted
        assert "body/div.post/p" in found[0].wrapper.split("\n") and "body/div.post/h1?" in found[0].wrapper.split("\n")


def test_names_about_the_layout_do_not_hide_the_text(spark):
    names = ["has-sidebar", "no-sidebar", "header-fixed", "comments-open", "sidebar"]
    inner = "<div class='site-footer'>End {0}</div><div class='cookie-notice'>Cookies {0}</div>"
    pages = [(f"https://{n}.example/", f"<body class='{n}'><div class='post'>Post {i}</div>{inner.format(i)}")
             for i, n in enumerate(names)]
    pages += [(f"https://in-{n}.example/", f"<div class='{n}'><article class='{n}'><p>Post {i}</p></article></div>"
               + inner.format(i)) for i, n in enumerate(names)]
    pages += [("https://talk.example/", "<article><p>Post</p></article><div class='comment-list'>"
               "<article><p>Nice</p></article></div>")]
    assert page_texts(spark, pages) == [f"Post {i}" for i in range(5)] * 2 + ["Post"]


def test_wrappers_mark_optional_and_repeated_slots():
    a = [("h1", False, False), ("p", True, False)]
    b = [("h1", False, False), ("quote", False, False), ("p", False, False)]
    assert wrappers.align(a, b) == [("h1", False, False), ("quote", False, True), ("p", True, False)]


@pytest.mark.parametrize("unit", ["<a ", "<! ", "<div>a", "<a x='>' ", '<p class="a>b', "</ul>a", "<!--", "<script>"])
def test_long_broken_pages_in_linear_time(unit):
    started = time.process_time()
    wrappers.slots(unit * (1_000_000 // len(unit)))
    assert time.process_time() - started < 30


def test_broken_tags_hide_no_text():
    def texts(page):
        return [t for _, t in wrappers.slots(page)]

    assert texts("<p class='x>bold</p>") == ["bold"]
    assert texts('<p>1 < 2 <i title="a>b">more</i><p>end <a href=\'') == ["1 < 2 more", "end"]


def test_small_and_large_hosts_are_treated_alike(spark):
    for n in (2, 4, 5, 9):
        pages = [("https://few.example/", f"<body><p>Home</p><div class='post'><p>Story {i}</p></div>") for i in range(n)]
        assert page_texts(spark, pages) == [f"Story {i}" for i in range(n)]
