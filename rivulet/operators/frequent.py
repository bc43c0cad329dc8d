"""The most frequent items of each group, from summaries of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.config import cut_lineage

# Items a summary tracks. It misses a count by at most 3.5 parts in so many of the
# group's items, and by nothing while the group has fewer different ones.
TRACKED_ITEMS = 100_000


def most_frequent(df: DataFrame, group: str, item: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """``group, item, count, total``: the ``k`` most frequent items of each group, and its number of items.

    Every task sums up its rows in one summary per group, and only these are shuffled, so neither a hot
    item nor many rare ones weigh on a task. A group whose items are so evenly frequent that its
    summary cannot name ``k`` of them is counted exactly; so is one with fewer than ``k`` items.
    ``df`` is read a second time only if there is such a group.
    """
    summaries = cut_lineage(df.groupBy(group).agg(
        F.expr(f"approx_top_k(`{item}`, {int(k)}, {int(tracked)})").alias("_top"), F.count(F.lit(1)).alias("total"),
    ), "frequent_items")
    named = summaries.where(F.size("_top") >= k).select(group, "total", F.explode("_top").alias("_found")).select(
        group, F.col("_found.item").alias(item), F.col("_found.count").alias("count"), "total")
    even = summaries.where(F.size("_top") < k).select(group, "total")
    if even.isEmpty():
        return named
    counted = df.join(even, group).groupBy(group, "total", item).agg(F.count(F.lit(1)).alias("count"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("count"), item))
    exact = counted.withColumn("_place", place).where(F.col("_place") <= k)
    return named.unionByName(exact.drop("_place"))
