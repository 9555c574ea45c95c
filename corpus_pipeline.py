"""From raw documents to packed training sequences, stage by stage.

``run(spark, tables_dir)`` reads ``documents`` and applies STAGES in order. Each stage
works on what its predecessor kept, written as Parquet and read again, so a stopped
run loses one stage at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tunetally.llm import stages
from tunetally.llm.tables import written
from tunetally.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return stages.in_known_languages(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the rules on form or leave their language's perplexity band."""
    return stages.of_good_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return stages.one_per_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the sources by weight; a document may appear up to three times."""
    return stages.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and cut into sequences of 4096 tokens, one row per piece of a document."""
    return stages.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
