"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import (byte_pairs, inner_product, language, mixing, near_text, near_vectors, packing, ranking,
                          repeats, secrets, toxicity, wrappers)
from tierline.sources.tables import read_source


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_text.near_duplicates(read_source(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links to others of its label and their group."""
    return near_vectors.near_duplicate_vectors(read_source(spark, root, "embeddings"))


def top_embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return inner_product.top_inner_products(read_source(spark, root, "embeddings"),
                                            F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them, by id, is held out of training."""
    docs = read_source(spark, root, "documents")
    held_out = language.hashed_fold("doc_id", 4) == 2
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return language.identify(marked, docs.where(held_out.isNull() | ~held_out),
                             keep=["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by id, is held out of training."""
    docs = read_source(spark, root, "documents")
    labels = read_source(spark, root, "labels").select("doc_id", "toxic")
    held_out = language.hashed_fold("doc_id", 5) == 0
    lexicon = toxicity.learn(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return (toxicity.score_toxicity(marked, lexicon, keep=["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    docs = read_source(spark, root, "documents")
    return secrets.scan(docs, secrets.train(docs))


#: Weights of the mixture: domains, then languages of any domain.  Sources count alike.
DOMAIN_WEIGHTS = {"web": 0.6, "curated": 0.4}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def mixture(docs: DataFrame, max_epochs: int = 2) -> DataFrame:
    """Documents mixed to the weights above; sources with an even number are curated."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    domain = F.when(number % 2 == 0, "curated").otherwise("web")
    weights = {(d,): w for d, w in DOMAIN_WEIGHTS.items()} | {
        (d, lang): w for d in DOMAIN_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()}
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")},
                      weights, max_epochs=max_epochs)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents that enter the mixture, once per epoch."""
    return mixture(read_source(spark, root, "documents")).select("doc_id", "lang", "source", "mix_epoch")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack(read_source(spark, root, "documents"), tokenizer_file())


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the rest."""
    return repeats.remove_repeats(read_source(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_text(read_source(spark, root, "pages"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranking.rank_documents(read_source(spark, root, "documents"), read_source(spark, root, "benchmark"))


def byte_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    tokens = byte_pairs.read_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = byte_pairs.encode(read_source(spark, root, "documents"), tokens)
    return byte_pairs.decode(coded, tokens).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
