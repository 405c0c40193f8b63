"""Columns worked out for loans, from a frame of statistics or from statistics that the loans carry already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["loan_id", "label_month"]


def derive(loans: DataFrame, stats: DataFrame | None, columns: dict[str, Column]) -> DataFrame:
    """The key of each loan with `columns`, computed from its row in `stats`.

    Without `stats`, the loans carry the statistics themselves and keep all their columns, so
    that many features of a loan take one pass and no join.
    """
    if stats is None:
        return loans.withColumns(columns)
    return loans.select(*KEY).join(stats, KEY, "left").select(*KEY, *[c.alias(name) for name, c in columns.items()])


def brought_together(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by `keys` into as many parts as the session shuffles into.

    Without a number, Spark merges parts until their compressed size reaches a limit. Rows that are then paired
    with label months, or grouped with wide statistics, would so take gigabytes of memory in a single task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """The columns of several frames, each with one row per key, in one row per key; null where a frame has none.

    The rows of all frames are grouped at once. A task so sorts a single input, while joins would sort
    one for every frame and hold all of them in memory together.
    """
    rows = None
    for i, frame in enumerate(frames):
        part = frame.select(*KEY, F.struct(*[c for c in frame.columns if c not in KEY]).alias(f"_{i}"))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    names = [f"_{i}" for i in range(len(frames))]
    grouped = brought_together(rows, *KEY).groupBy(*KEY).agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
    return grouped.select(*KEY, *[f"{c}.*" for c in names])
