"""Near-duplicate text within groups, by Jaccard similarity of 3-grams.

Exact for every pair at or above the threshold, without comparing all pairs
of a group.  Prefix filtering: order all grams of a group (rarest first); a
pair with Jaccard >= t must share a gram among the first
``n - ceil(t * n) + 1`` grams of each side.  Only those prefix grams are
joined.  Grams are counted within their group, so one that most of its texts
hold (a city's name in the names of its places) stays out of the prefixes.

Each distinct text of a group is compared once.  Ids are attached to the
similar texts by the last joins, whose rows are the result.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import checkpointed


def grams(c) -> F.Column:
    """Distinct 3-character substrings of a text; a shorter text is its own gram."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.length(c)
    three = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(c, i, 3))
    return F.when(n < 3, F.array(c)).otherwise(F.array_distinct(three))


def similar_pairs(entities: DataFrame, id_col: str, text_col: str, group_cols: list[str],
                  threshold: float = 0.8) -> DataFrame:
    """(id_a, id_b, similarity) with id_a < id_b in the same group and the best
    Jaccard similarity of their texts at least ``threshold``.

    ``threshold`` is taken as a fraction p/q with small q (0.8 = 4/5) so the
    prefix length uses exact integer arithmetic.
    """
    share = Fraction(threshold).limit_denominator(1000)
    num, den = share.numerator, share.denominator
    text = [*group_cols, text_col]
    entities = checkpointed(entities.select(id_col, *text).dropna().distinct())
    texts = checkpointed(entities.select(*text).distinct().withColumn("text_no", F.monotonically_increasing_id()))
    # Ids with the same texts have the same similarity to every other id.
    listed = checkpointed(entities.join(texts, text).groupBy(F.col(id_col).alias("id"))
                          .agg(F.sort_array(F.collect_list("text_no")).alias("texts")))
    held = listed.select("texts").distinct().select("texts", F.explode("texts").alias("text_no"))
    a = held.select(F.col("text_no").alias("no_a"), F.col("texts").alias("texts_a"))
    b = held.select(F.col("text_no").alias("no_b"), F.col("texts").alias("texts_b"))
    best = (_similar_texts(texts, text_col, group_cols, num, den).join(a, "no_a").join(b, "no_b")
            .groupBy(F.least("texts_a", "texts_b").alias("texts_a"), F.greatest("texts_a", "texts_b").alias("texts_b"))
            .agg(F.max("similarity").alias("similarity")))
    a = listed.select(F.col("id").alias("a"), F.col("texts").alias("texts_a"))
    b = listed.select(F.col("id").alias("b"), F.col("texts").alias("texts_b"))
    return (best.join(a, "texts_a").join(b, "texts_b")
            .where((F.col("texts_a") != F.col("texts_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "similarity"))


def _similar_texts(texts: DataFrame, text_col: str, group_cols: list[str], num: int, den: int) -> DataFrame:
    """(no_a, no_b, similarity) of the texts of a group that are at least num/den alike, no_a <= no_b.

    A pair is made at its first common gram only.  What follows that gram on
    either side bounds what they share, which drops most pairs unseen.
    """
    exploded = texts.select("text_no", *group_cols, F.explode(grams(text_col)).alias("gram"))
    freq = exploded.groupBy(*group_cols, "gram").agg(F.count(F.lit(1)).alias("df"))
    ranked = (exploded.join(freq, [*group_cols, "gram"]).groupBy("text_no", *group_cols)
              .agg(F.sort_array(F.collect_list(F.struct("df", "gram")))["gram"].alias("g"))
              .withColumn("n", F.size("g")))
    prefix_len = F.col("n") - F.expr(f"CAST((n * {num} + {den} - 1) DIV {den} AS INT)") + 1
    prefixes = ranked.select("*", F.posexplode(F.slice("g", F.lit(1), prefix_len)).alias("pos", "gram"))
    a, b = (prefixes.select(*group_cols, "gram", F.col("text_no").alias(f"no_{x}"), F.col("g").alias(f"g_{x}"),
                            F.col("n").alias(f"n_{x}"), (F.col("n") - F.col("pos")).alias(f"rest_{x}")) for x in "ab")
    total = F.col("n_a") + F.col("n_b")
    common = F.array_intersect("g_a", "g_b")
    return (a.join(b, [*group_cols, "gram"])
            .where((F.col("no_a") <= F.col("no_b")) & (F.least("rest_a", "rest_b") * (num + den) >= total * num))
            .where((F.size(common) * (num + den) >= total * num) & (common[0] == F.col("gram")))
            .select("no_a", "no_b", (F.size(common) / (total - F.size(common))).alias("similarity")))
