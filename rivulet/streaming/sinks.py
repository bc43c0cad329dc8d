"""Idempotent sinks for batch and micro-batch output.

Without a transactional table format, a micro-batch is made replay-safe by
writing it to its own folder (``.../batch_id=<n>``) with ``overwrite``: a
replayed batch replaces its earlier attempt instead of adding to it. Readers
then see each batch once. Stand-ins for external stores (a wide-column store,
a document collection, an output topic) are Parquet tables of the rows those
stores would receive, so the logic above them is the same and testable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column family and qualifier of the cell that holds a user's click total.
CELL_FAMILY = "stat"
CELL_QUALIFIER = "clickStat"


def write_batch(df: DataFrame, out_dir: str, batch_id: int, fmt: str = "parquet",
                part_name: str = "batch_id") -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{out_dir}/{part_name}={int(batch_id)}")


def write_day_parts(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch to a folder of its own below each ``day`` it holds, replacing an earlier attempt."""
    df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite").partitionBy("day", "batch_id").option(
        "partitionOverwriteMode", "dynamic").parquet(out_dir)


def read_batches(spark, out_dir: str, schema: str | None = None) -> DataFrame:
    """All written micro-batches, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)


def preview(df: DataFrame, n: int = 20, title: str | None = None) -> None:
    """Print the first ``n`` rows of a batch (console output of a stream)."""
    if n <= 0:
        return
    if title:
        print(title)
    df.show(n, truncate=False)


def preview_table(df: DataFrame, n: int = 20) -> None:
    """Print a table's schema and its first ``n`` rows (never an unbounded collect)."""
    if n <= 0:
        return
    df.printSchema()
    df.show(n, truncate=False)


def write_topic_records(records: DataFrame, out_dir: str, servers: str | None = None) -> DataFrame:
    """Publish ``topic, key, value[, partition]`` records and return them as published.

    The records land at ``out_dir`` (a Parquet copy of the topic, read back and
    returned); with ``servers`` that copy is then sent to Kafka, so the topic
    receives exactly the rows that were kept.
    """
    records.write.mode("overwrite").parquet(out_dir)
    published = records.sparkSession.read.parquet(out_dir)
    if servers is not None:
        cols = [c for c in ("topic", "key", "value", "partition") if c in published.columns]
        if "partition" in cols and published.where(F.col("partition").isNotNull()).limit(1).count() == 0:
            cols.remove("partition")  # no chosen partitions: the producer picks by key
        published.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return published
