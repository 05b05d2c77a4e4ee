"""Document operators against brute-force versions and on odd rows."""

import hashlib
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tierline.llm import language, mixing, near_text, packing, repeats, secrets, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "va") for b in ("n", "so", "ri", "del", "pa", "ux")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies in a chain, shared passages, short and empty texts."""
    rng = random.Random(4)
    base = prose(rng, 120).split()
    out = [" ".join(base), " ".join(base).upper(), "  ".join(base)]
    chain = list(base)
    for k in range(12):
        chain[9 * k] = f"edit{k}"
        out.append(" ".join(chain))
    passage = prose(rng, 40)
    out += [f"{prose(rng, 60)} {passage} {prose(rng, 30)}" for _ in range(10)]
    out += [None, "", " \n\t ", "one", "One", "two words", "four words are here", "x" * 70000, passage,
            "a\x85b c", " ".join(["again"] * 500)]
    return dict(enumerate(out))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)


def components(ids, linked):
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(t):
        lower = "".join(c.lower() if c.isascii() else c for c in t or "")
        w = lower.encode().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}

    def linked(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0

    expected = components(list(texts), linked)
    got = near_text.near_duplicates(frame(spark, texts), block_rows=4).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeats_match_brute_force(spark, texts):
    first = {}
    got = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    for i, t in sorted(texts.items()):
        words = (t or "").encode().split()
        covered = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                covered.update(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(covered), kept)


def test_added_tokens_in_texts_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, tokens = Tokenizer.from_file(path), packing.WordTokens(path)
    for text in ("one <|endoftext|> two", "a<|startoftext|>b", "<|ENDOFTEXT|>", "< | endoftext | >"):
        ids = np.frombuffer(tokens.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_is_gapless_and_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(frame(spark, texts), path, size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for i, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        assert [r.start for r in sorted(by_doc[i], key=lambda r: r.piece)] == list(range(0, len(ids), 64))
        for r in by_doc[i]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_sequence_plans_use_every_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 20): rng.randint(1, 9) for _ in range(rng.randint(1, 12))}
        used = defaultdict(int)
        for lengths, many in packing.plan_sequences(counts, 20):
            assert many > 0 and sum(lengths) <= 20
            for length in lengths:
                used[length] += many
        assert used == counts


def test_shortages_go_to_siblings_first():
    rooms = {("web", "en"): 10.0, ("web", "de"): 100.0, ("books", "en"): 100.0}
    got = mixing.budgets(rooms, {("web",): 0.5, ("books",): 0.5}, 100.0)
    assert got == {("web", "en"): 10.0, ("web", "de"): 40.0, ("books", "en"): 50.0}
    assert mixing.budgets({}, {}, 10.0) == {}


def test_mixture_fills_the_budget_of_each_leaf(spark):
    from pyspark.sql import functions as F

    rows = [(i, prose(random.Random(i), 20), "en" if i % 3 else None, "a" if i < 250 else "b", 0)
            for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("mix", F.lit(1))
    out = mixing.mix(docs, {"source": F.col("source")}, {("a",): 0.5, ("b",): 0.5}, share=0.5, max_epochs=2)
    got = out.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.max("mix_epoch").alias("e")).collect()
    assert {r.source: (r.n, r.e) for r in got} == {"a": (75, 1), "b": (75, 2)}
    assert out.columns == [*docs.columns, "mix_epoch"]


def test_a_long_document_does_not_block_its_leaf(spark):
    from pyspark.sql import functions as F

    rows = [(i, prose(random.Random(i), 2000 if i in (7, 100) else 20), "en", "a" if i < 100 else "b", 0)
            for i in range(101)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n", mixing.word_count())
    for seed in range(4):
        out = mixing.mix(docs, {"source": F.col("source")}, {}, share=0.5, seed=seed)
        got = {r.source: (r.n, r.most) for r in out.groupBy("source").agg(
            F.sum("n").alias("n"), F.max("n").alias("most")).collect()}
        assert set(got) == {"a", "b"}
        assert all(1495 <= n < 1495 + most for n, most in got.values())


def test_languages_and_scripts(spark):
    rng = random.Random(1)
    german = ["über", "straße", "nicht", "schön", "und", "auch"]
    greek = ["και", "λόγος", "είναι", "θάλασσα"]
    english = ["the", "which", "house", "with", "thing"]

    def text(words, n=60):
        return " ".join(rng.choice(words) for _ in range(n))

    known = spark.createDataFrame([(text(w), lang) for w, lang in (
        (german, "de"), (greek, "el"), (english, "en")) for _ in range(20)], "text string, lang string")
    mixed = text(german, 30) + " " + text(english, 60)
    asked = {1: text(german), 2: text(greek), 3: mixed, 4: None, 5: "123 !!", 6: ""}
    got = {r.doc_id: r for r in language.identify(frame(spark, asked), known).collect()}
    assert [got[i].lang_pred for i in sorted(got)] == ["de", "el", "en", "und", "und", "und"]
    assert [s.lang for s in got[3].spans] == ["de", "en"]
    assert mixed[got[3].spans[1].start:got[3].spans[1].end] == mixed[len(mixed.rsplit(" ", 60)[0]) + 1:]
    nothing = language.identify(frame(spark, asked), known.where("false")).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_texts_are_kept_by_fit_to_learned_languages(spark):
    import corpus_pipeline

    rng = random.Random(1)
    words = {"de": ["über", "straße", "nicht", "schön", "auch"], "en": ["the", "which", "house", "with", "thing"],
             "es": ["señor", "pero", "mañana", "cuando", "ella"]}

    def text(choice, n=40):
        return " ".join(rng.choice(choice) for _ in range(n))

    rows = [(i, text(words[lang]), lang, None, 0) for i, lang in enumerate(sorted(words) * 20)]
    rows += [(100, text(["все", "люди", "рождаются"]), None, None, 0), (101, text(["wszyscy", "ludzie", "rodzą"]), None, None, 0),
             (102, " ".join(text(w) for w in words.values()), None, None, 0), (103, "12 !", None, None, 0)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id for r in kept} == {*range(60), 102}
    assert all(r.lang == sorted(words)[r.doc_id % 3] for r in kept if r.doc_id < 60)


def test_toxic_terms_in_disguise():
    lexicon = toxicity.Lexicon({"trash": 8.0, "clown": 8.0}, start=-4.0, rate=0.01)
    import ahocorasick

    machine = ahocorasick.Automaton()
    for term, weight in (("trash", 8.0), ("clown", 8.0), ("trash can", None)):
        machine.add_word(term, (len(term), weight))
    machine.make_automaton()

    def score(text):
        return toxicity._one(machine, text, lexicon)

    for text in ("you TRASH", "tr@sh!", "clоwn", "cl0wn", "such trash###"):
        assert score(text)[0] >= 0.5, text
    for text in ("", "a trash can", "subtrash", "fine words"):
        assert score(text)[0] < 0.5, text
    assert score("trash " + "word " * 2000)[0] < 0.5 < score("trash " + "word " * 20)[0]


def test_secret_patterns_and_learned_spans(spark):
    # All credentials here are made up for the test.
    key = hashlib.sha1(b"a").hexdigest()
    assert secrets.pattern_spans("token=token:abcdefgh") == []
    assert secrets.pattern_spans(f'é API_key : "{key}"') == [
        (2, 13 + len(key), "assign"), (13, 13 + len(key), "hex")]
    assert secrets.pattern_spans("AKIA" + "A1" * 8 + " AKIA123") == [(0, 20, "access")]
    rng = random.Random(3)
    rows = {i: f"{prose(rng, 30)} token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" {prose(rng, 30)}"
            for i in range(60)} | {100 + i: prose(rng, 60) for i in range(60)}
    model = secrets.train(frame(spark, rows))
    asked = {1: "the key " + key.upper() + " is here", 2: prose(rng, 50), 3: None, 4: ""}
    got = {r.doc_id: r for r in secrets.scan(frame(spark, asked), model).collect()}
    assert got[1].spans == "tagged:8:48"
    assert [got[i].spans for i in (2, 3, 4)] == ["", "", ""]
    assert got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in secrets.redact(frame(spark, asked), model).collect()}
    assert clean == asked | {1: "the key [SECRET] is here"}


def test_secrets_are_redacted_to_their_end(spark, monkeypatch):
    # All credentials here are made up for the test.
    asked = ["use token=123456789:AAHxyz90 now", "password=Winter2024!xyz", 'set {"token":"abcdef123"}, then',
             "key=" + "0a" * 12 + "XYZ9 end", "commit=" + "0a" * 12 + "."]
    monkeypatch.setattr(secrets, "_tagged", lambda texts, model: [
        [(t.index(w), t.index(w) + len(w)) for w in t.split() if len(w) > 12] for t in texts])
    found = secrets.find_spans(asked, None)
    assert [[s[2] for s in spans] for spans in found] == [
        ["assign", "rest"], ["assign", "rest"], ["assign"], ["hex", "tagged"], ["hex"]]
    assert [asked[i][slice(*found[i][1][:2])] for i in (0, 1, 3)] == [
        "token=123456789:AAHxyz90", "password=Winter2024!xyz", "0a" * 12 + "XYZ9"]
    monkeypatch.undo()
    clean = secrets.redact(frame(spark, dict(enumerate(asked[:3]))), None).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["use [SECRET] now", "[SECRET]", 'set {"[SECRET]"}, then']


def test_empty_tables(spark, texts):
    none = frame(spark, texts).where("false")
    assert near_text.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert secrets.train(none) is None and secrets.scan(none, None).count() == 0
    assert language.identify(none, none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_intersections_and_joining_pairs():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 9000, n)).astype(np.uint64) for n in (0, 1, 50, 4000, 7000)]
    got = near_text.intersections(sets, sets[1:])
    assert got.tolist() == [[len(set(a.tolist()) & set(b.tolist())) for b in sets[1:]] for a in sets]

    linked = np.array([[0, 1, 1], [0, 0, 1], [0, 0, 0]], bool)
    part = np.arange(6)
    pairs = near_text.joining(linked, np.arange(3), np.arange(3, 6), part)
    assert sorted(pairs) == [(0, 4), (0, 5), (1, 5)]
    assert part[0] == part[1] == part[4] == part[5] and len(set(part.tolist())) == 3


@pytest.mark.parametrize("unit", ["token=aaaaaa!", "token='aaaaaa! ", "secret: abcdefgh, ", "a1B2c3D4e5F6 "])
def test_secrets_of_long_texts_in_linear_time(unit):
    """Made-up assignments, a megabyte of them."""
    rng = np.random.default_rng(2)
    model = secrets.SecretModel([rng.normal(size=(n, 3)) for n in secrets.FEATURE_SIZES], np.zeros((3, 3)))
    started = time.process_time()
    secrets.find_spans([unit * (1_000_000 // len(unit))], model)
    assert time.process_time() - started < 30


def test_letters_of_every_plane(spark):
    old_italic, deseret = "\U00010300\U00010301 ", "\U00010400\U00010428 "
    docs = frame(spark, {1: old_italic * 9, 2: deseret * 9, 3: "\U0001F600 1", 4: "plain"}).fillna("en", ["lang"])
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, docs).collect()}
    assert found == {1: "en", 2: "en", 3: "und", 4: "en"}


def test_branches_without_a_weight_count_as_the_least():
    rooms = {("a", "en"): 100.0, ("a", None): 100.0, ("a", "de"): 100.0}
    weights = {("a", "en"): 0.6, ("a", "de"): 0.2}
    shares = mixing.budgets(rooms, weights, 50.0)
    assert shares == pytest.approx({("a", "en"): 30, ("a", None): 10, ("a", "de"): 10})
