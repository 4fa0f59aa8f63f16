"""Small tables that tests build, with odd rows among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, rows: list[tuple], extra: str = "") -> DataFrame:
    """Rows of (doc_id, text), with further columns named in ``extra`` all set to 7."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for name in extra.split():
        df = df.selectExpr("*", f"7 as `{name}`")
    return df
