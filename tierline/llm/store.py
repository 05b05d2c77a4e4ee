"""Intermediate tables in the shared checkpoint folder, and work split into blocks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: later jobs read files that every executor can reach, so
    losing an executor repeats no earlier stage.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: What the tasks of one kind leave in a worker for the next of their kind.
_left: dict[object, object] = {}


def left_over(key: object, make: Callable[[], object]) -> object:
    """An object that is costly to make, kept until the worker gets other work."""
    if key not in _left:
        _left[key] = make()
    return _left[key]


def tidy(run: Callable[[Iterator], Iterator], keeps: object = None) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInPandas``, with a worker that stays small between tasks.

    Workers serve one stage after another.  What other kinds of tasks left in
    them goes first, but for the object ``keeps`` names, and at the end the
    memory that the task freed returns to the system.
    """
    def tidied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key in [k for k in _left if k != keeps]:
            del _left[key]
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)
    return tidied


def pieces(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The batches in smaller ones, so that results as long as the texts leave bit by bit."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows].reset_index(drop=True)


def block_pairs(rows: DataFrame, keys: list[str], node: str, block_rows: int,
                weight: str | None = None, block_weight: int = 0) -> DataFrame:
    """Repeat ``rows`` so that every pair of a group's rows meets in some task.

    A group of one row has no pair and is left out; one of at most
    ``block_rows`` rows stays whole.  A larger one is cut
    into blocks by a hash of ``node`` and its rows go to every pair of blocks
    that holds theirs: columns ``block`` (the row's own), ``block_a`` and
    ``block_b`` (the pair, a <= b).  Group by ``keys``, ``block_a`` and
    ``block_b`` and compare block a with block b; no task then holds more
    than two blocks, whatever the size of the group.  With ``weight``, blocks
    are also small enough to hold about ``block_weight`` of that column.
    """
    needed = F.ceil(F.col("_n") / block_rows)
    if weight:
        needed = F.least("_n", F.greatest(needed, F.ceil(F.col("_weight") / block_weight)))
    blocks = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                      F.sum(weight or F.lit(0)).alias("_weight")).where("_n > 1")
              .select(*keys, needed.cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(F.lit("block"), node), F.col("_blocks")).cast("int")
    dealt = (rows.join(blocks, keys).withColumn("block", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (dealt.withColumn("block_a", F.least("block", "_other"))
            .withColumn("block_b", F.greatest("block", "_other")).drop("_blocks", "_other"))


def map_groups(rows: DataFrame, keys: list[str], schema: str,
               run: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``run`` on the rows of each group, for very many groups of bounded size.

    Groups arrive sorted, many to an Arrow batch, so a group costs no exchange
    with Python of its own as in ``applyInPandas``.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = _starts(rest, keys)
            if len(starts) > 1:
                yield from _apply(rest, starts)
                rest = rest.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield from _apply(rest, np.array([0, len(rest)]))

    def _apply(frame, starts):
        out = [run(frame.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        out = [x for x in out if len(x)]
        if out:
            yield pd.concat(out, ignore_index=True)

    return (rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(tidy(each), schema))


def _starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions where a new group begins; the last group may go on in the next batch."""
    new = np.zeros(len(frame), bool)
    new[:1] = True
    for k in keys:
        v = frame[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)
