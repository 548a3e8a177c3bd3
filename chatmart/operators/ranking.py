"""Ranks without ordering a whole table, or a whole group of it, in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, out: str = "rank", by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a larger ``value`` (ties share a rank).

    With ``by``, ranks count within each group of equal columns; NULLs form a
    group. A window over the rows would order each group on one task. Instead
    the rows are first counted per distinct value; the distinct values of a
    count of N rows number at most about sqrt(2N), and only that small
    histogram is ordered. The rank is then joined back on group and value.
    """
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        *(F.col(c).alias(f"_{c}") for c in (*by, value)),
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("long").alias(out),
    )
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by), F.col(value) == F.col(f"_{value}"))
    return df.join(ranks, same).drop(*(f"_{c}" for c in (*by, value)))
