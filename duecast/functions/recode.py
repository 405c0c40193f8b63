"""Generic column recodings used across the feature jobs: missing flags and fills,
value maps, infinities, threshold flags and row sums. Each takes column names, so
it works on any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_and_fill(df: DataFrame, column: str, fill, flag: str | None = None) -> DataFrame:
    """Record a 0/1 missing indicator for `column`, then fill its nulls with `fill`."""
    flag = flag or f"{column}_isna"
    return df.withColumn(flag, F.col(column).isNull().cast("int")).withColumn(
        column, F.coalesce(F.col(column), F.lit(fill).cast(df.schema[column].dataType))
    )


def recode(column: str, mapping: Mapping, default=None) -> Column:
    """A column mapped through `mapping`; values not in it become `default` (or stay, if None)."""
    expr = None
    for k, v in mapping.items():
        hit = F.col(column) == F.lit(k)
        expr = F.when(hit, F.lit(v)) if expr is None else expr.when(hit, F.lit(v))
    if expr is None:
        return F.col(column)
    return expr.otherwise(F.col(column) if default is None else F.lit(default))


def replace_infinities(column: str, value: float) -> Column:
    """Positive and negative infinity replaced by `value`."""
    c = F.col(column)
    return F.when(c.isin(float("inf"), float("-inf")), F.lit(value)).otherwise(c)


def threshold_flag(column: str, above: float) -> Column:
    """1 where the value exceeds `above`, else 0 (null counts as 0)."""
    return F.coalesce((F.col(column) > F.lit(above)).cast("int"), F.lit(0))


def row_sum(columns: Sequence[str]) -> Column:
    """Sum of several columns of one row."""
    expr = F.col(columns[0])
    for c in columns[1:]:
        expr = expr + F.col(c)
    return expr
