"""Messages of a partitioned log passed on once, remembered as ranges of offsets.

Offsets of a partition follow each other with few gaps, so what was read is a few ranges
per partition. They are stored by span of offsets, and a micro-batch reads and
replaces only the spans it holds messages of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.config import cut_lineage, path_exists
from rivulet.operators.offsets import OFFSET_BUCKET_SPAN

RANGES_SCHEMA = "topic string, partition int, from_offset bigint, until_offset bigint"


class SeenOffsets:
    """The offsets that earlier micro-batches read, kept in ``store``."""

    def __init__(self, store: str, span: int = OFFSET_BUCKET_SPAN):
        self.store = store
        self.span = span
        self._in_line: DataFrame | None = None

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each message of ``batch`` that no earlier micro-batch read.

        Also stores what has been read with this micro-batch. ``batch`` holds ``topic, partition, offset``
        and any other columns. A replayed micro-batch gives the same rows again. The rows are cached
        until :meth:`release`.
        """
        self.release()
        spark = batch.sparkSession
        read = batch.select("*", F.floor(F.col("offset") / F.lit(self.span)).cast("bigint").alias("_span"))
        key = ["topic", "partition", "_span"]
        placed = read.withColumns({
            "from_offset": F.col("offset"), "until_offset": F.col("offset") + 1, "_message": F.lit(True)})
        # The first micro-batch has nothing to look up, so it needs no spans and is read once.
        looks_up = path_exists(spark, self.store)
        if looks_up:
            read.persist()
        try:
            if looks_up:
                spans = [r[0] for r in read.select("_span").distinct().collect()]
                if not spans:
                    return batch
                ranges = self._stored(spark, spans, batch_id).withColumn("_message", F.lit(False))
                placed = placed.unionByName(ranges, allowMissingColumns=True)
            # Stored ranges and messages by offset, with the end of what comes before each.
            up_to_here = Window.partitionBy(*key).orderBy("from_offset", "_message").rowsBetween(
                Window.unboundedPreceding, -1)
            seen_until = F.coalesce(F.max("until_offset").over(up_to_here), F.lit(-1))
            self._in_line = placed.withColumn("_seen_until", seen_until).persist()
            self._merged(self._in_line, key).select(
                "topic", "partition", "from_offset", "until_offset", F.col("_span").alias("span"),
                F.lit(int(batch_id)).alias("batch_id"),
            ).write.mode("overwrite").partitionBy("span", "batch_id").option(
                "partitionOverwriteMode", "dynamic").parquet(self.store)
        finally:
            if looks_up:
                read.unpersist()
        fresh = F.col("_message") & (F.col("_seen_until") <= F.col("offset"))
        return self._in_line.where(fresh).select(*batch.columns)

    def release(self) -> None:
        """Give up the cached rows of the last micro-batch."""
        if self._in_line is not None:
            self._in_line.unpersist()
            self._in_line = None

    @staticmethod
    def _merged(in_line: DataFrame, key: list[str]) -> DataFrame:
        """The ranges that the rows ``in_line`` make up, found in one pass over them.

        A range starts at each row with a gap before it. It ends where the next start has seen the
        offsets until, and the last one at the largest end.
        """
        start = F.when(F.col("from_offset") > F.col("_seen_until"), F.col("from_offset"))
        pieces = in_line.groupBy(*key, start.alias("from_offset")).agg(
            F.max("until_offset").alias("_end"), F.max(F.when(start.isNotNull(), F.col("_seen_until"))).alias("_before"))
        all_of_key = Window.partitionBy(*key)
        next_start = F.lead("_before").over(all_of_key.orderBy(F.col("from_offset").asc_nulls_last()))
        return pieces.withColumn("until_offset", F.coalesce(next_start, F.max("_end").over(all_of_key))).where(
            "from_offset IS NOT NULL")

    def _stored(self, spark: SparkSession, spans: list[int], batch_id: int) -> DataFrame:
        """The ranges of ``spans`` as the last micro-batch before this one left them."""
        folders = [folder for span in spans if path_exists(spark, folder := f"{self.store}/span={span}")]
        schema = RANGES_SCHEMA + ", _span bigint"
        if not folders:
            return spark.createDataFrame([], schema)
        stored = spark.read.schema(RANGES_SCHEMA + ", span bigint, batch_id bigint").option(
            "basePath", self.store).parquet(*folders).where(F.col("batch_id") < batch_id)
        last = F.max("batch_id").over(Window.partitionBy("span"))
        # A copy: Spark gives up cached rows that were read from a folder when it writes to the folder.
        return cut_lineage(stored.withColumn("_last", last).where("batch_id = _last").select(
            "topic", "partition", "from_offset", "until_offset", F.col("span").alias("_span")), "seen_offsets")
