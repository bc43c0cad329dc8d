"""Many names looked for in many lines at once, through an index of short pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a name that are looked up before it is compared whole.
PIECE = 3


def _pieces(text: str, size: int) -> Column:
    """Every run of ``size`` characters of ``text``; null where it is shorter."""
    letters = F.split(text, "")

    def runs(letters: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(letters) - size, F.lit(0)))
        return F.transform(starts, lambda at: F.concat(*[F.get(letters, at + i) for i in range(size)]))

    # Bound in an array, so that the text is cut once.
    return F.get(F.transform(F.array(letters), runs), 0)


def mentions(lines: DataFrame, names: DataFrame, id_col: str = "seq", line_col: str = "line",
             name_col: str = "name") -> DataFrame:
    """``id_col, name_col, pos`` for each name that occurs in a line, with the place where it first does.

    A name occurs wherever its characters stand in a row, also inside a word; ``pos`` counts
    characters from 1. Null and empty names never occur. Repeated lines and names count once.

    Each name is filed under its first characters, each line looks up all of its own runs of
    that length, and only the names found there are compared. So a line is not compared with every
    name; Spark broadcasts the names while they are few.
    """
    filed = names.select(F.col(name_col).alias("_name")).where("_name != ''").distinct().withColumn(
        "_piece", F.left("_name", F.lit(PIECE)))
    # At most PIECE different lengths.
    sizes = sorted(r[0] for r in filed.select(F.length("_piece")).distinct().collect())
    if not sizes:
        sizes = [PIECE]
    asked = lines.select(id_col, line_col, F.explode_outer(F.array_distinct(
        F.concat(*[_pieces(line_col, size) for size in sizes]))).alias("_piece"))
    found = asked.join(filed, "_piece").select(id_col, F.col("_name").alias(name_col), F.position("_name", line_col).alias("pos"))
    return found.where("pos > 0").distinct()
