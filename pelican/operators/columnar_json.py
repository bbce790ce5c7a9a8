"""Column-oriented JSON documents ``{column: {row_id: value}}`` to rows, and back.

Documents cover chunks of row ids so no document grows with the table. Parsing explodes each
document into (row id, column, value) cells and pivots them back with the given column names;
values travel as JSON text, so numbers keep their exact values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rows_to_documents(df: DataFrame, row_id: str, columns: Sequence[str], chunk: int = 1000) -> DataFrame:
    """One JSON document per chunk of ``chunk`` row ids, holding every listed column.

    Null values are written as JSON null inside each column's object.
    """
    cells = df.select(F.floor(F.col(row_id) / chunk).alias("chunk"),
                      F.col(row_id).cast("string").alias("rid"), *[F.col(c) for c in columns])
    per_col = [F.map_from_entries(F.collect_list(F.struct("rid", F.col(c)))).alias(c) for c in columns]
    grouped = cells.groupBy("chunk").agg(*per_col)
    return grouped.select("chunk", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("document"))


def documents_to_rows(docs: DataFrame, schema: StructType, row_id: str = "row_id",
                      document: str = "document") -> DataFrame:
    """Rows from column-oriented documents; a row id missing from a column gets null there."""
    parsed = docs.select(F.from_json(F.col(document), "map<string,map<string,string>>").alias("d"))
    cells = (parsed.select(F.explode("d").alias("column", "values"))
                   .select("column", F.explode("values").alias("rid", "value")))
    names = [f.name for f in schema.fields if f.name != row_id]
    wide = cells.groupBy("rid").pivot("column", names).agg(F.first("value"))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != row_id]
    id_type = schema[row_id].dataType if row_id in schema.fieldNames() else "bigint"
    return wide.select(F.col("rid").cast(id_type).alias(row_id), *typed)
