"""Each stage of the corpus pipeline on odd documents with clashing columns."""

import random

import corpus_pipeline as pipeline
from tierline.sources.tables import read_source

CLASHES = ["score", "spans", "lang_pred", "kept_id", "mix_epoch", "kept"]


def prose(rng, n):
    return " ".join(rng.choice(["this", "house", "stands", "near", "green", "water", "and", "old", "trees"]) + "."[:i % 9 == 8]
                    for i in range(n))


def documents(spark):
    """Made-up documents: copies, foreign and empty texts, and an invented password."""
    rng = random.Random(6)
    texts = [prose(rng, 60) for _ in range(40)]
    texts += [texts[0], texts[0] + " more", None, "", "12 34", "Съешь же ещё этих мягких французских булок " * 3,
              texts[1] + " password=Winter2024!xyz end"]
    rows = [(i, t, "en", f"src{i % 3}", 0 if t is None else len(t), *[f"{c} {i}" for c in CLASHES])
            for i, t in enumerate(texts)]
    return texts, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                        + ", ".join(f"{c} string" for c in CLASHES))


def run(spark, stage, docs):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert all(r[c] == f"{c} {i}" for i, r in rows.items() for c in CLASHES)
    assert stage(spark, docs.limit(0), "").count() == 0
    return rows


def test_language_stage(spark):
    texts, docs = documents(spark)
    labelled = docs.where("doc_id < 40 or doc_id > 44")
    kept = run(spark, pipeline.known_language, labelled)
    assert set(range(40)) <= set(kept)
    assert not {42, 43, 44} & set(run(spark, pipeline.known_language, docs))


def test_near_duplicate_stage(spark):
    _, docs = documents(spark)
    assert set(range(47)) - set(run(spark, pipeline.one_of_each_group, docs)) == {40, 41, 46}


def test_secrets_stage(spark):
    texts, docs = documents(spark)
    kept = run(spark, pipeline.without_secrets, docs)
    assert len(kept) == len(texts) and "Winter2024" not in kept[46].text
    assert all(kept[i].text == t and kept[i].n_chars == (None if t is None else len(t)) for i, t in enumerate(texts[:46]))
    assert pipeline.without_secrets(spark, docs.drop("n_chars"), "").count() == len(texts)


def test_mixture_stage(spark):
    _, docs = documents(spark)
    kept = run(spark, pipeline.target_mixture, docs)
    assert 0 < len(kept) < docs.count()


def test_packing_stage(spark):
    texts, docs = documents(spark)
    placed = pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in placed} == set(range(len(texts)))
    assert pipeline.packed(spark, docs.limit(0), "").count() == 0


def test_stages_in_a_row(spark, data_dir):
    packed = pipeline.run(spark, f"{data_dir}/sf0.001")
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert ids and ids <= {r.doc_id for r in read_source(spark, f"{data_dir}/sf0.001", "documents").collect()}
