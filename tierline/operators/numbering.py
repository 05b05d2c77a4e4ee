"""Gapless numbers in sorted order without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import checkpointed


def numbered(df: DataFrame, order: list[str], out: str, start: int = 1) -> DataFrame:
    """``df`` with the rows numbered from ``start`` by ``order``, NULL first.

    Rows are spread by ranges of the keys and stored; each range then counts
    on from the rows of the ranges before it.  Only one count per range passes
    through the driver.  ``order`` should tell all rows apart.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = checkpointed(df.repartitionByRange(parts, *order).withColumn("__range", F.spark_partition_id()))
    before, at = [], start - 1
    for part, rows in sorted(map(tuple, spread.groupBy("__range").count().collect())):
        before.append((part, at))
        at += rows
    offsets = df.sparkSession.createDataFrame(before, "__range int, __before long")
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return (spread.join(F.broadcast(offsets), "__range")
            .withColumn(out, F.col("__before") + place).drop("__range", "__before"))
