"""Reports over the raw records of the newest snapshot: canonical keys,
record rules and shared attributes.

Canonical names (``norm``) need Unicode composition, which Spark lacks, so
they come from an Arrow-batched pandas UDF.  Where only the distinct
spellings matter, the UDF runs on the distinct spellings rather than on
every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.casts import lenient_float
from tierline.functions.text import is_blank, norm, strip_ws, website_host
from tierline.operators.conform import conform, load_spec
from tierline.operators.summary import count_specs, null_safe_join, totals_over_combinations
from tierline.places import PLACE_TYPES
from tierline.plans import inputs
from tierline.session import checkpointed, new_work_dir
from tierline.sources.tables import read_table, replace_table

RAW_KEYS = ["country", "state", "city", "place_type"]
NORM_KEYS = ["norm_country", "norm_state", "norm_city", "norm_type"]


def normalized_spellings(records: DataFrame) -> DataFrame:
    """Distinct raw (country, state, city, type) with canonical forms and rows."""
    combos = records.groupBy(*RAW_KEYS).agg(F.count(F.lit(1)).alias("row_count"))
    return combos.select(*RAW_KEYS, *[norm(r).alias(n) for r, n in zip(RAW_KEYS, NORM_KEYS)],
                         "row_count")


def normalize_place_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each raw location and type spelling with its canonical form."""
    return normalized_spellings(inputs.latest_records(spark, root))


def normalized_hierarchy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hierarchy counts per row over canonical location and type names.

    Plan: spellings are counted (one aggregate), canonicalised once each,
    totalled per canonical combination, and the totals are joined back to the
    rows on the raw spelling, so the Python UDF never sees the full row set.
    """
    records = inputs.latest_records(spark, root)
    spellings = checkpointed(normalized_spellings(records))
    specs = count_specs(["norm_country", "norm_state", "norm_city"], "norm_type",
                        ["country", "state", "city"], "type")
    canon = spellings.groupBy(*NORM_KEYS).agg(F.sum("row_count").alias("qt_rows"))
    totals = totals_over_combinations(canon, specs).drop("qt_rows")
    mapping = null_safe_join(spellings.select(*RAW_KEYS, *NORM_KEYS), totals, NORM_KEYS)
    out = null_safe_join(records.select(*RAW_KEYS), mapping, RAW_KEYS)
    return out.select(*NORM_KEYS, *[n for n, _ in specs])


def state_field_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose two state fields differ after canonicalisation."""
    r = inputs.latest_records(spark, root)
    return (r.where(~norm("state").eqNullSafe(norm("state_province")))
            .select("id", "state", "state_province"))


def shared_website_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Website hosts used by two or more distinct places."""
    r = inputs.latest_records(spark, root).select("id", website_host("website_url").alias("host"))
    ids = (r.where(F.col("host").isNotNull()).select("host", "id").distinct()
           .groupBy("host").agg(F.count(F.lit(1)).alias("places"),
                                F.sort_array(F.collect_list("id")).alias("ids")))
    return ids.where(F.col("places") >= 2)


def chain_names(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names used by 3+ places in 2+ different cities."""
    r = inputs.latest_records(spark, root)
    r = r.select("id", norm("name").alias("name_key"), norm("country").alias("c"),
                 norm("state").alias("s"), norm("city").alias("t")).where("name_key IS NOT NULL")
    agg = r.groupBy("name_key").agg(
        F.countDistinct("id").alias("places"),
        F.countDistinct(F.struct("c", "s", "t")).alias("cities"),
        F.countDistinct(F.struct("c", "s")).alias("states"))
    return agg.where((F.col("places") >= 3) & (F.col("cities") >= 2))


def _not_number(c):
    v = lenient_float(c)
    return v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))


def coordinate_failure(lat: str = "latitude", lon: str = "longitude"):
    """Why a raw coordinate pair is unusable, or NULL when it is usable."""
    la, lo = lenient_float(lat), lenient_float(lon)
    return (F.when(is_blank(lat) | is_blank(lon), F.lit("missing"))
            .when(_not_number(lat) | _not_number(lon), F.lit("unparseable"))
            .when(~la.between(-90.0, 90.0) | ~lo.between(-180.0, 180.0), F.lit("out_of_range"))
            .when((la == 0) & (lo == 0), F.lit("zero")))


QUALITY_RULES = ["missing_name", "missing_type", "missing_city", "missing_state",
                 "missing_country", "unknown_type", "bad_coordinates"]


def record_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest snapshot breaking each record rule (all rules listed)."""
    r = inputs.latest_records(spark, root)
    known = F.lower(strip_ws("place_type")).isin(*PLACE_TYPES)
    checks = {
        "missing_name": is_blank("name"),
        "missing_type": is_blank("place_type"),
        "missing_city": is_blank("city"),
        "missing_state": is_blank("state_province"),
        "missing_country": is_blank("country"),
        "unknown_type": ~is_blank("place_type") & ~F.coalesce(known, F.lit(False)),
        "bad_coordinates": coordinate_failure().isNotNull(),
    }
    agg = r.agg(F.count(F.lit(1)).alias("row_count"),
                *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in QUALITY_RULES)
    return agg.selectExpr(f"stack({len(QUALITY_RULES)}, {stack}) AS (rule, failing_rows)",
                          "row_count")


def split_coordinates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with ``reason``) of raw records."""
    tagged = records.withColumn("reason", coordinate_failure())
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def quarantine_invalid_coordinates(spark: SparkSession, root: str,
                                   target: str | None = None) -> DataFrame:
    """Conform the usable rows and quarantine the rest with a reason.

    Usable rows go to the conformed table (spec 'places'), the others to a
    quarantine table of their own; the quarantine table is returned.
    """
    work = target or new_work_dir(spark, "coordinates")
    good, bad = split_coordinates(inputs.latest_records(spark, root))
    replace_table(conform(good, load_spec(inputs.column_specs(spark, root), "places")),
                  f"{work}/conformed")
    replace_table(bad.select("id", "latitude", "longitude", "reason"), f"{work}/quarantine")
    return read_table(spark, f"{work}/quarantine")
