"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, as a table with the
columns of ``documents``, and the folder of the source tables.  ``run``
writes every stage's result to the shared checkpoint folder, so a stage never
repeats the work of those before it.

Stages need the columns doc_id, text, lang and source.  Any other column passes
through unchanged, whatever its name; n_chars follows the text.  An empty table
stays empty, and rows that share an id are judged each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import language, near_text, packing, queries, secrets
from tierline.llm.store import written
from tierline.sources.tables import read_source


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_other_columns(stage: Stage) -> Stage:
    """``stage`` with the table's further columns under names that no operator uses."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        plain = {c: f"_other_{i}" for i, c in enumerate(others)}
        done = stage(spark, docs.withColumnsRenamed(plain), sf_dir)
        return done.withColumnsRenamed({new: old for old, new in plain.items()})
    return run


@with_other_columns
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts mostly in languages that labelled documents have, one or several.

    Null texts and those without letters go; ``lang`` becomes the language with the most letters.
    """
    found = language.identify(docs, docs, keep=docs.columns, reject=True)
    return (found.where(F.col("lang_pred") != "und")
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


@with_other_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates.

    Documents without words are in no group and stay.
    """
    kept = near_text.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept.distinct(), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


@with_other_columns
def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays, a null text null."""
    clean = secrets.redact(docs, secrets.train(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@with_other_columns
def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents by domain, language and source weights, each at most once.

    A null language or source is a branch of its own.
    """
    return queries.mixture(docs, max_epochs=1).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mixture", target_mixture),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the places of the packed pieces."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
