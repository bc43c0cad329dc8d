"""Tumbling and sliding windows over a timestamp column, epoch-aligned.

A window is labelled by its exclusive end: the tumbling window of ``ts`` is
``[batch_end - interval, batch_end)``; a sliding window ``[window_end -
length, window_end)`` exists for every ``window_end`` that is a multiple of
``slide``. Window ends are computed with integer arithmetic on epoch
microseconds, so they stay inside whole-stage code generation and do not
depend on the session time zone.

Sliding aggregates are computed per *pane* (a tumbling window of ``slide``)
first and only then for the ``length / slide`` windows that cover each pane:
rows are combined before anything else, so hot keys shrink to one row per pane
before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.config import cut_lineage, to_micros


# Window lengths over which sums run in one piece.
SPAN_LENGTHS = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(us: Column, step: int) -> Column:
    return us - F.pmod(us, F.lit(step))


def window_end(ts: Column | str, interval) -> Column:
    """End of the epoch-aligned tumbling window of ``interval`` holding ``ts``."""
    step = to_micros(interval)
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(_floor_to(us, step) + F.lit(step))


def sliding_window_ends(ts: Column | str, length, slide) -> Column:
    """Array of the ends of every sliding window holding ``ts``."""
    length_us, slide_us = to_micros(length), to_micros(slide)
    us = F.unix_micros(_col(ts))
    first = _floor_to(us, slide_us) + F.lit(slide_us)
    last = _floor_to(us + F.lit(length_us), slide_us)
    return F.transform(
        F.sequence(first, last, F.lit(slide_us).cast("bigint")),
        lambda e: F.timestamp_micros(e),
    )


def assign_sliding(df: DataFrame, ts: str, length, slide, out: str = "window_end") -> DataFrame:
    """One row per input row and sliding window holding its ``ts``.

    The ends are never empty for a timestamp, so an outer explode is used: it
    spares the ``size > 0`` filter Spark infers for a plain explode, which
    would build every array twice. A null timestamp's single null row is
    dropped.
    """
    exploded = df.withColumn(out, F.explode_outer(sliding_window_ends(ts, length, slide)))
    return exploded.where(F.col(out).isNotNull())


def sliding_sum(
    df: DataFrame,
    ts: str,
    keys: list[str],
    length,
    slide,
    value: Column | None = None,
    out: str = "count",
) -> DataFrame:
    """Sum of ``value`` (row count when ``None``) per sliding window and ``keys``.

    Output columns: ``window_end, *keys, out`` (BIGINT).

    A pane, the rows that lie in the same windows, adds its sum at its first window and takes it back
    after its last. Running sums of these changes are the windows' sums, so no task holds a copy of a
    pane for each of its windows. They run within spans of ``SPAN_LENGTHS`` lengths; a pane that
    reaches over the end of one counts in both.
    """
    length_us, slide_us = to_micros(length), to_micros(slide)
    span_us = SPAN_LENGTHS * slide_us * math.ceil(length_us / slide_us)
    measure = F.lit(1).cast("bigint") if value is None else value.cast("bigint")
    us = F.unix_micros(ts)
    panes = df.groupBy(
        (_floor_to(us, slide_us) + F.lit(slide_us)).alias("_from"),
        (_floor_to(us + F.lit(length_us), slide_us) + F.lit(slide_us)).alias("_to"), *keys,
    ).agg(F.sum(measure).alias("_sum"), F.count(measure).alias("_values")).where("_to > _from")

    def span_of(end: Column) -> Column:
        return F.floor(end / F.lit(span_us)).cast("bigint")

    spans = panes.select("*", F.explode_outer(
        F.sequence(span_of(F.col("_from")), span_of(F.col("_to") - F.lit(slide_us)))).alias("_span"))
    start = F.col("_span") * F.lit(span_us)
    total = F.coalesce("_sum", F.lit(0))
    changes = spans.select(*keys, "_span", F.explode_outer(F.array(
        F.struct(F.greatest("_from", start).alias("at"), total.alias("sum"), F.col("_values").alias("values"),
                 F.lit(1).alias("panes")),
        F.struct(F.least(F.col("_to"), start + F.lit(span_us)).alias("at"), (-total).alias("sum"),
                 (-F.col("_values")).alias("values"), F.lit(-1).alias("panes")),
    )).alias("_change")).select(*keys, "_span", "_change.*")
    in_order = Window.partitionBy(*keys, "_span").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select(
        *keys, "at", F.lead("at").over(in_order).alias("_next"),
        F.when(F.sum("values").over(so_far) > 0, F.sum("sum").over(so_far)).alias(out),
        F.sum("panes").over(so_far).alias("_panes"),
    ).where("_panes > 0 and _next > at")
    ends = F.sequence(F.col("at"), F.col("_next") - F.lit(slide_us), F.lit(slide_us).cast("bigint"))
    return sums.select(F.explode_outer(ends).alias("_end"), *keys, out).select(
        F.timestamp_micros("_end").alias("window_end"), *keys, out)


def sliding_distinct(df: DataFrame, ts: str, item: str, length, slide, out: str = "items", precision: int = 15) -> DataFrame:
    """``window_end``, ``out`` and ``rows`` per sliding window: its different ``item`` values, and its rows.

    Different values are estimated from sketches of ``2 ** precision`` bytes, one per pane, which
    the windows merge; so a value that is frequent or active for long is not carried from window to
    window. With the default precision two thirds of the estimates are within 0.6 % and practically all
    within 3 %; small numbers are exact.
    """
    pane = math.gcd(to_micros(length), to_micros(slide))
    start = F.timestamp_micros(_floor_to(F.unix_micros(ts), pane))
    panes = df.groupBy(start.alias("_pane")).agg(
        F.hll_sketch_agg(item, precision).alias("_sketch"), F.count(F.lit(1)).alias("_rows"))
    return assign_sliding(panes, "_pane", length, slide).groupBy("window_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(out), F.sum("_rows").alias("rows"))


def fill_empty_windows(counts: DataFrame, slide, end_col: str = "window_end",
                       value_col: str = "count") -> DataFrame:
    """Add a zero row for every window end between the first and the last one.

    The counts are written once (they are read for the bounds and for the
    join). Only the two bounds reach the driver; the grid of ends is a
    distributed ``range`` left-joined to the counts. For bounded data.
    """
    spark = counts.sparkSession
    counts = cut_lineage(counts, "window_counts")
    slide_us = to_micros(slide)
    lo, hi = counts.agg(
        F.min(F.unix_micros(end_col)), F.max(F.unix_micros(end_col))
    ).first()
    if lo is None:
        return counts.select(end_col, F.col(value_col).cast("bigint").alias(value_col))
    steps = (hi - lo) // slide_us + 1
    grid = spark.range(0, steps).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * F.lit(slide_us)).alias(end_col)
    )
    return (
        grid.join(counts, end_col, "left")
        .select(end_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col))
    )
