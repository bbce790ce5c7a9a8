"""Fan-out jobs over stored part documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parts as P
from ..session import fresh_dir, read_table
from ..sinks.documents import write_part_documents


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_parts(read_table(spark, tables_dir, "part_docs"))


def json_parts_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readable part documents with their integer foo; other documents are set aside."""
    out = out_dir or fresh_dir(spark, "part-scan")
    parsed = _parsed(spark, tables_dir)
    parsed.where("not valid").select("doc_id").write.mode("overwrite").parquet(f"{out}/set_aside")
    return P.readable_parts(parsed)


def map_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-part transform (doubling) over every usable part."""
    return P.map_parts(_parsed(spark, tables_dir))


def reduce_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact total of all part results."""
    return P.total(P.map_parts(_parsed(spark, tables_dir)))


def part_docs_reduce(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run: used and skipped parts and the total of the doubled values.

    Unusable documents are written to a set-aside table with doc id and reason.
    """
    out = out_dir or fresh_dir(spark, "part-reduce")
    parsed = _parsed(spark, tables_dir)
    P.set_aside(parsed).write.mode("overwrite").parquet(f"{out}/set_aside")
    return P.reduce_runs(parsed)


def json_parts_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per part result and one per run total; list what was written."""
    out = out_dir or fresh_dir(spark, "part-docs")
    listing = write_part_documents(P.map_parts(_parsed(spark, tables_dir)), out)
    listing.write.mode("overwrite").parquet(f"{out}/_listing")
    return spark.read.parquet(f"{out}/_listing").select("path", "document")


# Reference SQL (DuckDB, tables as views) stating what the part queries return.
_PARSED_PARTS_SQL = """
  SELECT doc_id, run_id, part_id, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS valid,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.foo') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(body, '$.foo') AS BIGINT) END AS foo
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM part_docs)"""

READABLE_PARTS_SQL = f"SELECT doc_id, run_id, part_id, foo FROM ({_PARSED_PARTS_SQL}) WHERE valid"

DOUBLED_PARTS_SQL = f"""
SELECT doc_id, run_id, part_id, CAST(foo AS DECIMAL(38,0)) * 2 AS bar
FROM ({_PARSED_PARTS_SQL}) WHERE valid AND foo IS NOT NULL
"""

TOTAL_OF_PARTS_SQL = f"""
SELECT count(*) AS parts, CAST(coalesce(sum(bar), 0) AS DECIMAL(38,0)) AS total FROM ({DOUBLED_PARTS_SQL})
"""

PER_RUN_PART_TOTALS_SQL = f"""
SELECT run_id, count(*) FILTER (WHERE valid AND foo IS NOT NULL) AS used,
       count(*) FILTER (WHERE NOT (valid AND foo IS NOT NULL)) AS skipped,
       CAST(coalesce(sum(CAST(foo AS DECIMAL(38,0)) * 2) FILTER (WHERE valid AND foo IS NOT NULL), 0)
            AS DECIMAL(38,0)) AS total
FROM ({_PARSED_PARTS_SQL}) GROUP BY run_id
"""

PART_DOCUMENT_LISTING_SQL = f"""
WITH d AS ({DOUBLED_PARTS_SQL})
SELECT 'results/' || CAST(run_id AS VARCHAR) || '/' || part_id || '.json' AS path,
       '{{"bar":' || CAST(arg_max(bar, doc_id) AS VARCHAR) || '}}' AS document
FROM d GROUP BY run_id, part_id
UNION ALL
SELECT 'total/' || CAST(run_id AS VARCHAR) || '.json', '{{"total":' || CAST(sum(bar) AS VARCHAR) || '}}'
FROM d GROUP BY run_id
"""
