"""From raw documents to packed training sequences, stage by stage.

``run`` writes each stage's rows as Parquet and hands them to the next.  The
models learn from the labelled documents as they were before any stage, so a
stage that drops most bad texts leaves the next one enough to learn from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dimweave.llm import decontaminate, near_duplicates, packing, quality_model, quality_rules
from dimweave.llm.tables import read_texts
from dimweave.sources.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the base rules or the learned decision list reject."""
    known = quality_rules.labelled_statistics(read_texts(spark, sf_dir, "documents"), read_texts(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, quality_rules.learn_rules(known))


def apply_quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the factorisation machine scores below 0.7."""
    model = quality_model.fit_quality(read_texts(spark, sf_dir, "documents"), read_texts(spark, sf_dir, "labels"))
    return quality_model.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or are made of shorter items by half."""
    return decontaminate.remove_contaminated(docs, read_texts(spark, sf_dir, "benchmark"), short_share=0.5)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096; the tokenizer's folder is in ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality model", apply_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
