"""DataFrame-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_one_row_aggregates(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row.

    The rows are stacked with a union and folded with ``first``, which keeps
    the plan a union of tiny inputs rather than a join.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols: list[str] = []
    for f in frames:
        cols.extend(f.columns)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once per row, however many later columns and filters read them.

    The optimizer moves filters below a plain projection and computes there anew what they
    read. It does not move them below a generator, and this one yields each row once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
