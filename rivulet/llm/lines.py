"""Removal of repeated passages, found as windows of three consecutive lines.

Every run of three lines is hashed; of a run that occurs more than once in the
corpus the first occurrence stays and the lines of all later ones go.
Overlapping runs merge, so a longer repeated passage goes as a whole. A line is
only removed where an earlier equal one remains somewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage

WINDOW_LINES = 3


def _lines(text_col: str):
    return F.split(F.col(text_col), "\n")


def _windows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row ``id``, ``at`` (positions of its lines), ``h1``, ``h2`` per window of ``df``."""
    hashed = F.transform(
        _lines(text_col),
        lambda line, at: F.struct(
            at.alias("at"), F.xxhash64(F.trim(line)).alias("h"), (F.trim(line) != "").alias("filled")
        ),
    )
    rows = df.select(F.col(id_col).alias("id"), F.filter(hashed, lambda x: x["filled"]).alias("lines"))
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)
    rows = rows.where(F.size("lines") >= WINDOW_LINES).select("id", "lines", F.explode(starts).alias("k"))
    line = [F.get("lines", F.col("k") + i) for i in range(WINDOW_LINES)]
    return rows.select(
        "id",
        F.array(*(x["at"] for x in line)).alias("at"),
        # Two hashes, so that unequal windows do not meet in a very large corpus.
        F.xxhash64(*(x["h"] for x in line)).alias("h1"),
        F.xxhash64(F.lit("second"), *(x["h"] for x in line)).alias("h2"),
    )


def remove_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with repeated passages cut from ``text_col``, and ``lines_removed``.

    The first occurrence is that in the row with the smallest id, at the lowest
    line. White space at the ends of a line is not compared, and blank lines
    are skipped. Texts of fewer than three filled lines, and null texts, stay
    as they are with ``lines_removed`` 0. Rows that share an id count as one
    document; rows with a null id are not compared. An earlier column
    ``lines_removed`` is replaced.
    """
    windows = cut_lineage(_windows(df.where(F.col(id_col).isNotNull()), id_col, text_col), "lines")
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("h1", "h2", "first")
    )
    later = windows.join(cut_lineage(repeated, "lines"), ["h1", "h2"]).where(
        F.struct("id", "at") > F.col("first")
    )
    covered = (
        later.select(F.col("id").alias(id_col), F.explode("at").alias("at"))
        .groupBy(id_col).agg(F.collect_set("at").alias("_covered"))
    )
    columns = [c for c in df.columns if c != "lines_removed"]
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(every, F.col("_covered")), lambda at: F.get("_lines", at))
    return (
        df.join(covered, id_col, "left")
        .withColumn("_lines", F.when(F.col("_covered").isNotNull(), _lines(text_col)))
        .withColumn(text_col, F.when(F.col("_covered").isNull(), F.col(text_col))
                    .otherwise(F.array_join(kept, "\n")))
        .select(*columns, F.coalesce(F.size("_covered"), F.lit(0)).alias("lines_removed"))
    )
