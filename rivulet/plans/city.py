"""City-document and relational-table loads.

City documents arrive as JSON text, some pretty-printed over several lines
and some with zero-padded numbers. They are parsed under a declared schema
where they lie (a column of the landed table), so the work splits across
tasks like any other scan; documents that are not one well-formed JSON object
are listed separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import with_object
from rivulet.sources.readers import document_scan, jdbc_scan
from rivulet.sources.tables import read_table
from rivulet.streaming.sinks import preview_table

# For readers of whole files; the landed documents are read field by field below.
CITY_SCHEMA = "id INT, cityId INT, cityName STRING, address STRING"


def read_city_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """``docs`` with ``_doc``: the declared fields, null for a body that is not
    one well-formed JSON object. Text fields are still of any JSON type."""
    fields = "id:int,cityId:int,cityName:variant,address:variant"
    return with_object(docs, body, fields, "_doc", allowNumericLeadingZeros="true")


def parse_city_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """``doc_id`` and the four declared fields; a field of another JSON type is
    null, and all four are null for a body that is not one well-formed JSON object."""

    def text(name: str) -> F.Column:
        value = F.col("_doc")[name]
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    return read_city_documents(docs, body).select(
        "doc_id", "_doc.id", "_doc.cityId", text("cityName").alias("cityName"), text("address").alias("address")
    )


def city_json_load(spark: SparkSession, data_dir: str, preview_rows: int = 20) -> DataFrame:
    """City documents under the declared schema."""
    loaded = parse_city_documents(read_table(spark, data_dir, "city_docs"))
    preview_table(loaded, preview_rows)
    return loaded


def city_docs_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """City documents that are not one well-formed JSON object."""
    docs = read_table(spark, data_dir, "city_docs")
    return read_city_documents(docs).where("_doc is null").select("doc_id", "body")


def load_document_collection(spark: SparkSession, path: str, preview_rows: int = 20,
                             sampling_ratio: float = 1.0) -> DataFrame:
    """An exported customer collection with an inferred schema, in customer column order."""
    docs = document_scan(spark, path=path, sampling_ratio=sampling_ratio)
    cols = {
        "c_custkey": "bigint", "c_name": "string", "c_nationkey": "bigint",
        "c_acctbal": "double", "c_mktsegment": "string",
    }
    present = set(docs.columns)
    loaded = docs.select(*[
        (F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in cols.items()
    ])
    preview_table(loaded, preview_rows)
    return loaded


def load_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    preview_rows: int = 20) -> DataFrame:
    """A whole database table, optionally read in parallel ranges of a numeric column."""
    loaded = jdbc_scan(spark, url, table, properties, partition_column, lower_bound,
                       upper_bound, num_partitions)
    preview_table(loaded, preview_rows)
    return loaded


# --- DuckDB statements of the same results ---------------------------------

CITY_DOCS_REJECTS_SQL = """
SELECT doc_id, body FROM city_docs
WHERE NOT coalesce(json_valid(regexp_replace(body, '([:\\[,]\\s*)0+(\\d)', '\\1\\2', 'g')), false)
   OR json_type(CASE WHEN json_valid(regexp_replace(body, '([:\\[,]\\s*)0+(\\d)', '\\1\\2', 'g'))
                THEN regexp_replace(body, '([:\\[,]\\s*)0+(\\d)', '\\1\\2', 'g') END) <> 'OBJECT'
"""

# Numbers with leading zeros are unpadded first (DuckDB's JSON reader rejects
# them); a field keeps its value only when its JSON type fits the declared one.
CITY_JSON_LOAD_SQL = r"""
WITH fixed AS (
    SELECT doc_id, regexp_replace(body, '([:\[,]\s*)0+(\d)', '\1\2', 'g') AS b FROM city_docs
),
checked AS (
    SELECT doc_id, CASE WHEN coalesce(json_valid(b), false)
                             AND json_type(CASE WHEN json_valid(b) THEN b END) = 'OBJECT'
                        THEN b END AS ok
    FROM fixed
)
SELECT doc_id,
       CASE WHEN json_type(ok, '$.id') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(ok, '$.id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(ok, '$.id') AS INTEGER) END AS id,
       CASE WHEN json_type(ok, '$.cityId') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(ok, '$.cityId') AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(ok, '$.cityId') AS INTEGER) END AS cityId,
       CASE WHEN json_type(ok, '$.cityName') = 'VARCHAR' THEN json_extract_string(ok, '$.cityName') END AS cityName,
       CASE WHEN json_type(ok, '$.address') = 'VARCHAR' THEN json_extract_string(ok, '$.address') END AS address
FROM checked
"""
