"""Idempotent per-batch outputs of streaming jobs.

``BatchParts`` keeps what each micro-batch emitted as one part folder named by
batch id (plus an attempt tag), marked complete by ``_SUCCESS``.  Appending a
batch that already has a complete part is a no-op, and an attempt interrupted
mid-write leaves an incomplete folder that readers ignore, so a stream
restarted from its checkpoint neither loses nor doubles a batch.  Parts are
append-only: a batch writes only its own rows, never the whole table.  A
``_batch`` column records which batch wrote a row, so readers can take the
newest value per key.

Every few batches the parts are compacted: the rows read so far (only the
newest per key, when keys are given) are written once more as a base
version tagged with the last batch it covers, and readers then read the
newest complete base plus the parts after it, so a read costs the live rows
and recent changes, not the whole history of batches.

``DatedVersions`` keeps one version folder per (date, batch): a batch that
recomputes some dates writes only those dates, and readers take the newest
complete version of every date.
"""

from __future__ import annotations

import urllib.parse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.tables import list_dirs, path_exists


def _complete(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch id -> first complete part folder under ``path``."""
    out: dict[int, str] = {}
    for name in list_dirs(spark, path):
        if name.startswith("b=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            out.setdefault(int(name[2:].split("-")[0]), name)
    return out


class BatchParts:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])

    def has(self, batch_id: int) -> bool:
        return batch_id in _complete(self.spark, self.path)

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Store ``rows`` as the part of ``batch_id``; skipped when present."""
        if self.has(batch_id):
            return False
        cols = [f.name for f in self.schema.fields if f.name != "_batch"]
        (rows.select(*cols, F.lit(batch_id).cast("long").alias("_batch"))
         .write.mode("errorifexists")
         .parquet(f"{self.path}/b={batch_id:012d}-{uuid.uuid4().hex[:8]}"))
        return True

    def _base(self) -> tuple[int, str] | None:
        bases = {}
        for name in list_dirs(self.spark, f"{self.path}/base"):
            if name.startswith("c=") and path_exists(self.spark,
                                                     f"{self.path}/base/{name}/_SUCCESS"):
                bases.setdefault(int(name[2:].split("-")[0]), name)
        if not bases:
            return None
        upto = max(bases)
        return upto, f"{self.path}/base/{bases[upto]}"

    def read(self) -> DataFrame:
        """The newest compacted base and every complete part written after it."""
        base = self._base()
        upto = base[0] if base else -1
        paths = [base[1]] if base else []
        paths += [f"{self.path}/{n}" for b, n in _complete(self.spark, self.path).items()
                  if b > upto]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    @staticmethod
    def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
        cols = [c for c in rows.columns if c not in keys]
        best = F.max_by(F.struct(*cols), F.col("_batch")).alias("r")
        return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"r.{c}") for c in cols])

    def newest_per_key(self, keys: list[str]) -> DataFrame:
        """The row written by the latest batch for each key."""
        return self._newest(self.read(), keys).drop("_batch")

    def compact(self, keys: list[str] | None = None, keep=None, fold=None) -> int | None:
        """Write the current rows as a base covering every complete part and
        return the last batch covered.  ``keys`` keeps the newest row per key,
        ``keep`` filters rows, and ``fold`` (a function of a DataFrame that
        keeps its columns) merges rows, e.g. summing additive partials."""
        parts = _complete(self.spark, self.path)
        if not parts:
            return None
        upto = max(parts)
        base = self._base()
        if base and base[0] >= upto:
            return base[0]
        rows = self.read()
        if keys:
            rows = self._newest(rows, keys)
        if keep is not None:
            rows = rows.where(keep)
        if fold is not None:
            rows = fold(rows)
        (rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists")
         .parquet(f"{self.path}/base/c={upto:012d}-{uuid.uuid4().hex[:8]}"))
        return upto


class DatedVersions:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_col: str):
        self.spark, self.path, self.schema, self.date_col = spark, path.rstrip("/"), schema, date_col

    def _folder(self, date: str) -> str:
        return f"{self.path}/d={urllib.parse.quote(date, safe='-')}"

    def write(self, batch_id: int, date: str, rows: DataFrame) -> bool:
        """Store ``rows`` (all of one date) as that date's version of ``batch_id``."""
        if batch_id in _complete(self.spark, self._folder(date)):
            return False
        (rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists")
         .parquet(f"{self._folder(date)}/b={batch_id:012d}-{uuid.uuid4().hex[:8]}"))
        return True

    def read(self) -> DataFrame:
        """The newest complete version of every date."""
        paths = []
        for name in list_dirs(self.spark, self.path):
            folder = f"{self.path}/{name}"
            versions = _complete(self.spark, folder)
            if versions:
                paths.append(f"{folder}/{versions[max(versions)]}")
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
