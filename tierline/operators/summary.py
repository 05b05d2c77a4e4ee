"""Hierarchy-by-category counts.

For a location hierarchy (coarse to fine, e.g. country, state, city) and a
category (e.g. place type), every row gets the number of rows sharing each
prefix of its location, with and without its category, and sharing its
category alone: ``2n + 1`` counts for ``n`` levels.  NULL is an ordinary key
value and text compares exactly.

Plan.  Counting with seven windows over the rows sorts all rows seven times
and sends each country, then each category, to a single task; neither key
has many values, so more executors would not help.  Instead the rows are
aggregated once to one row per distinct key combination, each total is summed
from those rows and joined back to them, and the combinations are joined back
to the rows, with null-safe equality.  Sums are partial before they shuffle,
so a hot key costs no more than a cold one, and no key's rows ever meet in one
task.  The combination table is broadcast to the rows only after counting it
against a limit; beyond the limit it is a shuffle join, and adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierline.session import checkpointed

# Largest number of distinct key combinations broadcast to the join (four
# short keys and seven counts: tens of megabytes at most).
BROADCAST_ROWS = 500_000


def count_specs(levels: list[str], category: str, level_labels: list[str],
                category_label: str) -> list[tuple[str, list[str]]]:
    """Output name and key columns of each count, finest level first."""
    out = []
    n = len(levels)
    for i in range(n - 1, -1, -1):
        out.append((f"qt_total_{level_labels[i]}_and_{category_label}",
                    levels[: i + 1] + [category]))
    for i in range(n - 1, -1, -1):
        out.append((f"qt_total_{level_labels[i]}", levels[: i + 1]))
    out.append((f"qt_total_{category_label}", [category]))
    return out


def key_combinations(df: DataFrame, keys: list[str], count_col: str = "qt_rows") -> DataFrame:
    """One row per distinct key combination (NULL a value) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def totals_over_combinations(combos: DataFrame, specs, count_col: str = "qt_rows",
                             within: list[str] | None = None) -> DataFrame:
    """Add each count to the combinations: the sum of ``count_col`` over those that share its keys.

    ``within`` names columns, such as a date, inside which everything is counted.
    """
    within = within or []
    combos = checkpointed(combos)
    out = combos
    for name, keys in specs:
        keys = [*within, *keys]
        if set(keys) == set(combos.columns) - {count_col}:
            out = out.withColumn(name, F.col(count_col))
        else:
            out = _join_on(out, combos.groupBy(*keys).agg(F.sum(count_col).alias(name)), keys)
    return out.select(*combos.columns, *[name for name, _ in specs])


def _join_on(big: DataFrame, small: DataFrame, keys: list[str], hint=lambda df: df) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; Spark picks the side to broadcast, if any."""
    right = hint(small.withColumnsRenamed({k: f"__r_{k}" for k in keys}))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys))
    return big.join(right, same).drop(*[f"__r_{k}" for k in keys])


def null_safe_join(big: DataFrame, small: DataFrame, keys: list[str],
                   broadcast_limit: int = BROADCAST_ROWS,
                   small_rows: int | None = None) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL.

    ``small`` is broadcast when its row count (given or counted here) is
    within ``broadcast_limit``; otherwise both sides are shuffled on the keys.
    """
    if small_rows is None:
        small_rows = small.count()
    return _join_on(big, small, keys, F.broadcast if small_rows <= broadcast_limit else lambda df: df)


def hierarchy_counts(df: DataFrame, levels: list[str], category: str,
                     level_labels: list[str], category_label: str,
                     broadcast_limit: int = BROADCAST_ROWS,
                     carry: list[str] | None = None) -> DataFrame:
    """One row per input row: the key columns and the ``2n + 1`` counts
    (plus any ``carry`` columns of the input, e.g. a layout key)."""
    keys = levels + [category]
    specs = count_specs(levels, category, level_labels, category_label)
    rows = df.select(*keys, *(carry or []))
    combos = checkpointed(totals_over_combinations(key_combinations(rows, keys), specs))
    joined = null_safe_join(rows, combos.drop("qt_rows"), keys, broadcast_limit,
                            small_rows=combos.count())
    return joined.select(*keys, *[name for name, _ in specs], *(carry or []))


def hierarchy_counts_by_window(df: DataFrame, levels: list[str], category: str,
                               level_labels: list[str], category_label: str) -> DataFrame:
    """The same counts as literal ``COUNT(*) OVER (PARTITION BY ...)`` windows.

    Kept as an independent formulation for checking; it sorts the rows once
    per count and does not scale with hot keys.
    """
    keys = levels + [category]
    specs = count_specs(levels, category, level_labels, category_label)
    return df.select(*keys, *[F.count(F.lit(1)).over(Window.partitionBy(*k)).alias(n)
                              for n, k in specs])


def distinct_hierarchy_counts(df: DataFrame, levels: list[str], category: str,
                              level_labels: list[str], category_label: str,
                              count_col: str = "qt_rows") -> DataFrame:
    """One row per distinct key combination with its row count and the counts."""
    keys = levels + [category]
    specs = count_specs(levels, category, level_labels, category_label)
    combos = key_combinations(df.select(*keys), keys, count_col)
    return totals_over_combinations(combos, specs, count_col)


def hierarchy_rollup(df: DataFrame, levels: list[str], category: str,
                     level_names: list[str], finest_name: str,
                     count_col: str = "row_count") -> DataFrame:
    """Row counts at every prefix of the hierarchy, the category at the finest
    level, and a grand total, tagged by ``level``.

    Uses ``ROLLUP`` (one shuffle, grouping sets expanded map-side);
    ``grouping_id`` tells a rolled-up NULL from a real NULL key.
    """
    keys = levels + [category]
    agg = (df.rollup(*keys).agg(F.count(F.lit(1)).alias(count_col),
                                F.grouping_id(*keys).alias("__gid")))
    n = len(keys)
    # grouping_id has bit (n-1-i) set when keys[i] is rolled up.
    names = ["total"] + level_names + [finest_name]
    level = None
    for depth, name in enumerate(names):
        gid = (1 << (n - depth)) - 1
        cond = F.col("__gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return agg.select(level.alias("level"), *keys, count_col)


def partition_count(df: DataFrame, keys: list[str], name: str,
                    broadcast_limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with ``name`` = the number of rows sharing its ``keys`` (NULL a
    value), as ``COUNT(*) OVER (PARTITION BY keys)`` gives, planned as an
    aggregate joined back with NULL-safe equality."""
    counts = checkpointed(key_combinations(df.select(*keys), keys, name))
    return null_safe_join(df, counts, keys, broadcast_limit, small_rows=counts.count())
