"""Spec-driven conform: cast and rename raw fields into a typed table.

A column spec is an ordered list of entries ``(name, type, rename_to)``.  Each
entry casts the raw field ``name`` to ``type`` (string, float or date) and
calls the result ``rename_to`` (``name`` when unset).  Fields that no entry
names pass through unchanged and come first, in input order; mapped columns
follow in entry order.  The whole conform is one projection, so Catalyst
keeps it inside the scan's code-generated stage.

Specs are checked before any data is touched: an unknown type, a field that
does not exist, a field named twice or an output name used twice is an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierline.functions.casts import SPEC_TYPES, cast_to


@dataclass(frozen=True)
class SpecEntry:
    entry_no: int
    name: str
    type: str
    rename_to: str | None = None

    @property
    def output(self) -> str:
        return self.rename_to if self.rename_to is not None else self.name


def load_spec(column_specs: DataFrame, spec_name: str) -> list[SpecEntry]:
    """Entries of one spec, in entry order.

    A spec is configuration of a few dozen rows, so it is brought to the
    driver; repeated copies of an entry collapse to one.
    """
    rows = (column_specs.where(F.col("spec_name") == spec_name)
            .select("entry_no", "name", "type", "rename_to").distinct()
            .orderBy("entry_no").collect())
    return [SpecEntry(r["entry_no"], r["name"], r["type"], r["rename_to"]) for r in rows]


def spec_issues(entries: list[SpecEntry], fields: list[str]) -> list[tuple[int, str]]:
    """Problems of a spec against the available fields, as (entry_no, issue).

    Names compare ignoring case, as Spark column names do.
    """
    issues: list[tuple[int, str]] = []
    field_keys = {f.lower() for f in fields}
    named = {e.name.lower() for e in entries}
    by_source: dict[str, list[int]] = {}
    by_output: dict[str, list[int]] = {}
    for e in entries:
        by_source.setdefault(e.name.lower(), []).append(e.entry_no)
        by_output.setdefault(e.output.lower(), []).append(e.entry_no)
    for e in entries:
        if e.type not in SPEC_TYPES:
            issues.append((e.entry_no, "unknown_type"))
        if e.name.lower() not in field_keys:
            issues.append((e.entry_no, "missing_field"))
        if len(by_source[e.name.lower()]) > 1:
            issues.append((e.entry_no, "repeated_source"))
        out = e.output.lower()
        if len(by_output[out]) > 1 or (out in field_keys and out not in named):
            issues.append((e.entry_no, "duplicate_output"))
    return sorted(set(issues))


def check_spec(entries: list[SpecEntry], fields: list[str]) -> None:
    """Raise ``ValueError`` naming every problem of the spec."""
    issues = spec_issues(entries, fields)
    if issues:
        by_no = {e.entry_no: e for e in entries}
        text = ", ".join(f"entry {n} ({by_no[n].name!r}): {i}" for n, i in issues)
        raise ValueError(f"invalid column spec: {text}")


def conform(df: DataFrame, entries: list[SpecEntry]) -> DataFrame:
    """Apply a checked spec to ``df`` in one ``select``; keeps every row."""
    check_spec(entries, df.columns)
    named = {e.name.lower() for e in entries}
    passthrough = [F.col(f"`{c}`") for c in df.columns if c.lower() not in named]
    mapped = [cast_to(F.col(f"`{e.name}`"), e.type).alias(e.output) for e in entries]
    return df.select(*passthrough, *mapped)


def spec_issue_table(spark: SparkSession, column_specs: DataFrame,
                     fields: list[str]) -> DataFrame:
    """Every problem of every spec as rows (spec_name, entry_no, issue).

    Computed with joins and windows over the spec table, so it runs the same
    for any number of specs; ``fields`` are the raw record field names.
    """
    specs = (column_specs.select("spec_name", "entry_no", "name", "type", "rename_to")
             .distinct()
             .withColumn("src", F.lower("name"))
             .withColumn("out", F.lower(F.coalesce("rename_to", "name"))))
    field_df = spark.createDataFrame([(f.lower(),) for f in fields], "field string")
    per_spec = Window.partitionBy("spec_name")
    specs = (specs
             .withColumn("n_src", F.count("*").over(Window.partitionBy("spec_name", "src")))
             .withColumn("n_out", F.count("*").over(Window.partitionBy("spec_name", "out")))
             .withColumn("named", F.collect_set("src").over(per_spec)))
    specs = specs.join(F.broadcast(field_df.withColumnRenamed("field", "src")
                                   .withColumn("src_is_field", F.lit(True))), "src", "left")
    specs = specs.join(F.broadcast(field_df.withColumnRenamed("field", "out")
                                   .withColumn("out_is_field", F.lit(True))), "out", "left")
    checks = [
        ("unknown_type", ~F.col("type").isin(*SPEC_TYPES)),
        ("missing_field", F.col("src_is_field").isNull()),
        ("repeated_source", F.col("n_src") > 1),
        ("duplicate_output", (F.col("n_out") > 1)
         | (F.col("out_is_field").isNotNull() & ~F.array_contains("named", F.col("out")))),
    ]
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (specs.select("spec_name", "entry_no", F.explode(issues).alias("issue"))
            .distinct())
