"""Prepare a text corpus for training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's ``docs``, so a lost executor never repeats an earlier
stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import mixing, packing, personal, quality, similar
from tidemark.session import materialize
from tidemark.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or mostly such lines."""
    return quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar.drop_similar(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return personal.mask_personal(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources; none is left out."""
    return mixing.mix_sources(docs, mixing.corpus_levels()).select(*docs.columns)


def packing_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training batches by length."""
    return packing.pack_batches(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
