"""Sums over ranges of an ordered column, without pairing ranges with points.

The edges of the ranges are put in one order with the points. A running sum at an
edge is the sum of all points before it, so a range's sum is the difference of two
of them. The work grows with ranges plus points, however many points a range holds
or ranges a point lies in, and running sums split hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import running_sums


def sums_in_ranges(ranges: DataFrame, points: DataFrame, keys: list[str], at: Column, low: Column, high: Column,
                   values: dict[str, Column]) -> DataFrame:
    """``ranges`` with the sum of each of ``values`` over the points of the same ``keys`` in it.

    A point lies in a range if ``low <= at < high``; all three are whole numbers. The sum is 0
    where no point does, where a bound is null and where ``high`` is not above ``low``. The rows of
    ``ranges`` must differ from each other.
    """
    low = F.coalesce(low, high)
    whole = F.struct(*[F.col(name) for name in ranges.columns]).alias("_range")

    def edges(bound: Column, sign: int) -> DataFrame:
        return ranges.select(*keys, bound.cast("bigint").alias("_at"), F.lit(False).alias("_is_point"), whole,
                             F.lit(sign).alias("_sign"), *[F.lit(0).cast("bigint").alias(out) for out in values])

    placed = points.select(*keys, at.cast("bigint").alias("_at"), F.lit(True).alias("_is_point"),
                           *[value.cast("bigint").alias(out) for out, value in values.items()])
    # An edge comes before the points at its own position.
    line = placed.unionByName(edges(low, -1).unionByName(edges(F.greatest(low, high), 1)), allowMissingColumns=True)
    summed = running_sums(line, keys, ["_at", "_is_point"], {f"_upto_{out}": F.col(out) for out in values})
    return summed.where(~F.col("_is_point")).groupBy("_range").agg(
        *[F.sum(F.col("_sign") * F.col(f"_upto_{out}")).alias(out) for out in values]
    ).select("_range.*", *values)
