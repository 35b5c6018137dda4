"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before kept; its result is written to the shared folder
and read again, so a stage that fails can start from a finished input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import exact_dedup, language_id, mixing, near_dedup, packing
from vigil.llm.staging import staged
from vigil.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language cannot be told."""
    return language_id.drop_undetermined(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into pieces and place them in sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
