"""Mixing of sources to target weights under a token budget.

The sources form a tree (domain, language, source).  The budget flows down
by weight; a branch that cannot use its share, because its documents would
have to repeat too often, leaves the rest to its siblings, and only what a
whole family cannot use goes to the branches above.  Each leaf then takes
whole epochs of its documents and the start of one more, in an order drawn
from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Weights = dict[tuple[str | None, ...], float]


def share_out(amount: float, weights: list[float], rooms: list[float]) -> list[float]:
    """Split ``amount`` by weight; what exceeds a room goes to the others by weight."""
    out = [0.0] * len(rooms)
    order = sorted((i for i in range(len(rooms)) if weights[i] > 0),
                   key=lambda i: rooms[i] / weights[i])
    total = sum(weights[i] for i in order)
    for i in order:
        out[i] = min(rooms[i], amount * weights[i] / total)
        amount -= out[i]
        total -= weights[i]
        if total <= 0:
            break
    return out


def budgets(rooms: dict[tuple, float], weights: Weights, amount: float) -> dict[tuple, float]:
    """Tokens for each leaf path.

    A path without a weight counts as much as the least of its siblings that
    have one, and 1 if none has.
    """
    def split(prefix: tuple, leaves: dict[tuple, float], given: float) -> dict[tuple, float]:
        depth = len(prefix)
        if list(leaves) == [prefix]:
            return {prefix: given}
        families: dict[tuple, dict[tuple, float]] = {}
        for path, room in leaves.items():
            families.setdefault(path[:depth + 1], {})[path] = room
        names = sorted(families, key=str)
        least = min((weights[n] for n in names if n in weights), default=1.0)
        given_to = share_out(given, [weights.get(n, least) for n in names],
                             [sum(families[n].values()) for n in names])
        return {p: x for n, g in zip(names, given_to) for p, x in split(n, families[n], g).items()}

    return split((), rooms, min(amount, sum(rooms.values()))) if rooms else {}


def word_count(text: str = "text") -> Column:
    """Words of a text, as an estimate of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, levels: dict[str, Column], weights: Weights, share: float = 0.8,
        max_epochs: int = 1, seed: int = 11, tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that fill a budget of ``share`` times all tokens.

    ``levels`` names the tree's levels from the top, with an expression for
    each; ``weights`` maps paths of any depth to their weight among siblings.
    A row is returned once per epoch it is taken in, with the column
    ``mix_epoch`` (from 1) added; no row comes more than ``max_epochs`` times.
    Null levels form branches of their own; rows without tokens, such as those
    with null texts, are always taken once.  A leaf takes documents until its budget is reached, so it may
    exceed the budget by a part of its last document.  The sums per leaf pass through the driver, never documents;
    the order within a leaf is cut into 4096 parts, so a leaf of any size is
    summed in parallel.
    """
    names = [f"_mix_{i}" for i in range(len(levels))]
    leaf = F.struct(*[c.cast("string").alias(n) for n, c in zip(names, levels.values())])
    rows = docs.withColumns({"_mix_leaf": leaf, "_mix_tokens": word_count() if tokens is None else tokens,
                             "_mix_order": F.xxhash64(F.lit(seed), "doc_id")})
    part = F.shiftright("_mix_order", 52)
    sums = rows.groupBy("_mix_leaf", part.alias("_mix_part")).agg(F.sum("_mix_tokens").alias("n"))
    totals = {tuple(r[0]): r.n for r in sums.groupBy("_mix_leaf").agg(F.sum("n").alias("n")).collect()}
    quota = budgets({k: float(n * max_epochs) for k, n in totals.items()}, weights,
                    share * sum(totals.values()))
    spark = docs.sparkSession
    plan = [(*k, int(q // max(totals[k], 1)), int(q - q // max(totals[k], 1) * totals[k]))
            for k, q in quota.items()]
    schema = ", ".join(f"{n} string" for n in names) + ", _mix_whole int, _mix_more long"
    plan = spark.createDataFrame(plan, schema).select(
        F.struct(*names).alias("_mix_leaf"), "_mix_whole", "_mix_more")
    before = (Window.partitionBy("_mix_leaf").orderBy("_mix_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (sums.select("_mix_leaf", "_mix_part", F.coalesce(F.sum("n").over(before), F.lit(0))
                          .alias("_mix_start")).join(plan, "_mix_leaf")
              .select(F.xxhash64("_mix_leaf").alias("_mix_key"), "_mix_part", "_mix_start",
                      "_mix_whole", "_mix_more"))
    key = F.xxhash64("_mix_leaf").alias("_mix_key")
    within = (Window.partitionBy("_mix_key", "_mix_part").orderBy("_mix_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = F.col("_mix_start") + F.sum("_mix_tokens").over(within) - F.col("_mix_tokens")
    times = (F.col("_mix_whole") + (ahead < F.col("_mix_more")).cast("int"))
    times = F.when(F.col("_mix_tokens") == 0, 1).otherwise(times)
    return (rows.select(*docs.columns, "_mix_tokens", "_mix_order", key, part.alias("_mix_part"))
            .join(starts, ["_mix_key", "_mix_part"]).withColumn("_mix_times", times)
            .where("_mix_times > 0")
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), "_mix_times")).alias("mix_epoch")))
