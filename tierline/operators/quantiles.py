"""Exact medians per group that spill instead of holding a group in memory.

Values are first counted per (group, value) with a partial aggregate, so
repeats collapse before the shuffle.  A running sum of those counts, in
value order within each group, gives every distinct value its rank range;
the median is the value at rank ``(n + 1) // 2`` averaged with the value at
rank ``n // 2 + 1`` (the mean of the two middle values when ``n`` is even).
The window sorts each group's distinct values and spills to disk when a
group is large, unlike an aggregate that keeps all values of a group in
memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out: str) -> DataFrame:
    """One row per group with the exact median of ``value_col`` (as double)."""
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, F.col(value_col).cast("double").alias("__v"))
              .agg(F.count(F.lit(1)).alias("__c")))
    ordered = Window.partitionBy(*group_cols).orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    ranked = (counts.withColumn("__hi", F.sum("__c").over(ordered))
              .withColumn("__n", F.sum("__c").over(whole))
              .withColumn("__lo", F.col("__hi") - F.col("__c")))
    r1 = F.floor((F.col("__n") + 1) / 2)
    r2 = F.floor(F.col("__n") / 2) + 1

    def covers(r):
        return (F.col("__lo") < r) & (r <= F.col("__hi"))

    return (ranked.groupBy(*group_cols)
            .agg(F.min(F.when(covers(r1), F.col("__v"))).alias("__m1"),
                 F.min(F.when(covers(r2), F.col("__v"))).alias("__m2"))
            .select(*group_cols, ((F.col("__m1") + F.col("__m2")) / 2).alias(out)))
