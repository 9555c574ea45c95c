"""Shared helpers of the corpus jobs: written intermediate tables and column hygiene."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.session import scratch_path, ship_packages

_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers, also without ``--py-files``."""
    ship_packages(spark, _PACKAGE_DIR)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return the stored table.

    Later jobs then start from files that every executor can read, and a lost
    executor never causes more than its own tasks to run again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_fold(doc_id: Column, parts: int) -> Column:
    """Fold 0 to ``parts - 1`` of a document: CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def frequent_from(counts: DataFrame, column: str, most: int) -> int:
    """The least power of two that at most ``most`` rows reach in ``column`` (1 or more in every row)."""
    size = F.length(F.bin(column)) - 1
    sizes = {row["size"]: row["n"] for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect()}
    least = max(sizes, default=-1) + 1
    while least and (most := most - sizes.get(least - 1, 0)) >= 0:
        least -= 1
    return 1 << least


def whole_groups(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.Table]:
    """Tables of ``size`` rows or more from rows sorted by their first column; rows equal in it stay together."""
    held, n = [], 0
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last and n + last >= size:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, n, batch = [], 0, batch.slice(last)
        held.append(batch)
        n += len(batch)
    if held:
        yield pa.Table.from_batches(held)
