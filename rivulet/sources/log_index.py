"""Which offsets each landed file of a message log holds, so that a reader opens only the files it needs.

The index is a Parquet folder with a row per file and partition. It grows with the
number of files, and each file is read for it once, when it is first seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.config import path_exists

INDEX_SCHEMA = "file string, topic string, partition int, smallest bigint, largest bigint"


def _file() -> Column:
    """The file a row lies in and when it was written: a file landed anew under its old name is another one."""
    written = F.unix_micros("_metadata.file_modification_time").cast("string")
    return F.concat_ws("@", "_metadata.file_path", written)


def file_offsets(log: DataFrame, index_dir: str) -> DataFrame:
    """The index of ``log``'s files in ``index_dir``, after files that are new to it have been added.

    ``log`` is a table read from files, with at least ``topic``, ``partition`` and ``offset``.
    Runs that add the same file at the same time store its rows twice, which changes nothing.
    """
    spark = log.sparkSession
    known = []
    if path_exists(spark, index_dir):
        index = spark.read.schema(INDEX_SCHEMA).parquet(index_dir)
        known = [r["file"] for r in index.select("file").distinct().collect()]
    new = log.where(~_file().isin(known)).groupBy(_file().alias("file"), "topic", "partition").agg(
        F.min("offset").alias("smallest"), F.max("offset").alias("largest"))
    new.write.mode("append").parquet(index_dir)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir)


def files_from(log: DataFrame, index: DataFrame, positions: DataFrame) -> DataFrame:
    """The rows of ``log`` in files that hold an offset at or after its partition's ``position``.

    Partitions without a position are wanted whole. Spark drops the other files when it lists
    the table, so they are not opened.
    """
    wanted = index.join(positions, ["topic", "partition"], "left").where("position IS NULL OR largest >= position")
    return log.where(_file().isin([r["file"] for r in wanted.select("file").distinct().collect()]))
