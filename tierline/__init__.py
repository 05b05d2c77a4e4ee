"""tierline: layered (raw, conformed, published) batch analytics on Spark.

The library lands JSON records from a paged HTTP API as dated raw snapshots,
conforms the newest snapshot into a typed table from a declarative column
spec, and publishes summary tables that give every row its counts across a
location hierarchy (country, state, city) and a category.  Around that core it
offers history, quality, geographic and streaming jobs over the same data.

Every operator is a function over DataFrames; nothing is collected to the
driver except bounded metadata (a column spec, a handful of dates).
"""

from tierline.session import get_spark

__all__ = ["get_spark"]
