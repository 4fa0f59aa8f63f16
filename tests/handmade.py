"""Write small hand-made input tables, in their declared schemas, to a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import _parse_datatype_string

from dimweave.sources.tables import SCHEMAS, table_path


def write_table(spark: SparkSession, root: str, name: str, rows: list[dict]) -> None:
    schema = _parse_datatype_string(SCHEMAS[name])
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
