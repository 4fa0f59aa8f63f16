"""Schemas of the text tables and their reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.sources.tables import table_path

TEXT_SCHEMAS: dict[str, str] = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_texts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TEXT_SCHEMAS[name]).parquet(table_path(root, name))
