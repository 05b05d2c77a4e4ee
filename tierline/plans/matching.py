"""Record matching over the newest snapshot: near-duplicate names and
clusters of ids that are the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import norm, phone_digits, postal_key
from tierline.operators.graph import connected_components, star_edges
from tierline.operators.similarity import similar_pairs
from tierline.places import CONTENT_FIELDS
from tierline.plans import inputs
from tierline.session import checkpointed, new_work_dir
from tierline.sources.tables import read_table, replace_table


def near_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of places in the same city whose canonical names are >= 0.8 alike."""
    r = inputs.latest_records(spark, root)
    ent = r.select("id", norm("name").alias("nm"), norm("country").alias("c"),
                   norm("state").alias("s"), norm("city").alias("t"))
    ent = ent.where(F.col("nm").isNotNull() & F.col("c").isNotNull()
                    & F.col("s").isNotNull() & F.col("t").isNotNull())
    return similar_pairs(ent, "id", "nm", ["c", "s", "t"], 0.8)


def duplicate_place_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Components of ids linked by (name, postal code) or by phone number."""
    r = inputs.latest_records(spark, root)
    name_postal = F.when(norm("name").isNotNull() & postal_key("postal_code").isNotNull(),
                         F.concat_ws("\u0001", F.lit("np"), norm("name"), postal_key("postal_code")))
    digits = phone_digits("phone")
    phone = F.when(F.length(digits) >= 7, F.concat(F.lit("ph\u0001"), digits))
    keys = r.select("id", F.explode(F.array(name_postal, phone)).alias("k"))
    edges = star_edges(keys, "id", "k")
    nodes = r.select(F.col("id").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
            .select(F.col("node").alias("id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))


def master_records(records: DataFrame, clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One whole record for each cluster of ids, and the crosswalk (id, master_id).

    Ids outside ``clusters`` (id, cluster_id) stand for themselves.  The record
    with most fields filled survives, of several the greatest by its fields in
    order, NULL lowest; its fields are never mixed with those of others.
    """
    crosswalk = (records.select("id").distinct().join(clusters.select("id", "cluster_id"), "id", "left")
                 .select("id", F.coalesce("cluster_id", "id").alias("master_id")))
    filled = sum(F.col(f).isNotNull().cast("int") for f in CONTENT_FIELDS)
    best = records.groupBy("id").agg(F.max(F.struct(filled.alias("filled"), *CONTENT_FIELDS)).alias("record"))
    masters = (best.join(crosswalk, "id").groupBy("master_id")
               .agg(F.max("record").alias("record"), F.count(F.lit(1)).alias("id_count"))
               .select(F.col("master_id").alias("id"), *[F.col(f"record.{f}") for f in CONTENT_FIELDS], "id_count"))
    return masters, crosswalk


def place_master_records(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge places listed under several ids; stores ``masters`` and the ``crosswalk``."""
    work = work or new_work_dir(spark, "masters")
    clusters = checkpointed(duplicate_place_clusters(spark, root))
    masters, crosswalk = master_records(inputs.latest_records(spark, root), clusters)
    replace_table(crosswalk, f"{work}/crosswalk")
    replace_table(masters, f"{work}/masters")
    return read_table(spark, f"{work}/masters")
