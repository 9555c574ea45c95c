"""Operators applied as filters of a corpus: documents in, documents out.

Verdicts belong to rows, while operators return them by ``doc_id``. A document is kept
if any row with its id is, so repeated rows (and rows without an id) share a fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.language_id import identify_languages
from tunetally.llm.mixing import mixed_documents
from tunetally.llm.near_duplicates import near_duplicate_groups
from tunetally.llm.packing import packed_pieces
from tunetally.llm.quality_rules import quality_verdicts
from tunetally.llm.tables import written


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is among those of ``kept``; null matches null."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """Documents in a language that the corpus itself teaches by its ``lang`` column."""
    return _with_ids(docs, identify_languages(docs).filter(~F.col("rejected")))


def of_good_quality(docs: DataFrame) -> DataFrame:
    """Documents that pass the rules on form and read like their language; null and empty texts go."""
    return _with_ids(docs, quality_verdicts(docs).filter("kept"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates (five-word shingles, similarity 0.8 or more).

    Rows are grouped by their texts alone, so ids may be missing or shared. Texts
    without words belong to no group and all stay. An empty table stays empty.
    """
    row = "row_" + "_" * max(map(len, docs.columns))  # longer than the name of any other column
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    kept = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text")).filter("kept").select(F.col("doc_id").alias(row))
    return numbered.join(kept.hint("shuffle_hash"), row, "left_semi").drop(row)


def mixed(docs: DataFrame) -> DataFrame:
    """Every document as often as the mix of sources takes it; a null source is a source of its own."""
    return mixed_documents(docs)


def packed(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all documents in sequences of tokens; a null or empty text is one end mark."""
    return packed_pieces(docs, tokenizer_file)
