"""Current sale lines: later reports of the same sale line replace earlier ones.

A sale line's natural key is its account, raw sale month, store, title,
ISRC, UPC, country and song/album flag (nulls equal to nulls, text compared
exactly).  Of all reports of a key the one with the greatest
(reporting_date, file_id, row_order) is current.  Lines are dealt by their
whole key over as many tasks as their number asks for, so merging never
gathers a catalog in one task and a task's memory does not grow with the
table.  The result is the same whether lines arrive at once or file by file,
in any order, any number of times.

The current-lines table is kept as numbered snapshots ``v=<n>`` under one
folder: a merge reads the latest snapshot, folds the new lines in and writes
the next one.  Nothing is overwritten in place, so a merge that stops half
way leaves the previous snapshot current.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NATURAL_KEY = ["account_id", "sale_month", "store", "title", "isrc", "upc", "country", "song_or_album"]
VERSION_ORDER = ["reporting_date", "file_id", "row_order"]
CARRIED = ["quantity", "team_percentage", "earnings_usd"]
# Lines that one task sorts: few while there are few tasks, more once there are MANY_TASKS.
# Up to that number Spark writes a shuffle as it goes, without gathering rows.
FEW_LINES, MOST_LINES, MANY_TASKS = 250_000, 1_000_000, 200
CURRENT_COLUMNS = [*NATURAL_KEY, *VERSION_ORDER, *CARRIED]


def current_lines(lines: DataFrame) -> DataFrame:
    """One row per natural key: the latest report of that sale line."""
    latest = F.max_by(F.struct(*VERSION_ORDER, *CARRIED), F.struct(*VERSION_ORDER)).alias("latest")
    merged = lines.groupBy(*NATURAL_KEY).agg(latest)
    return merged.select(*NATURAL_KEY, *[F.col(f"latest.{c}").alias(c) for c in [*VERSION_ORDER, *CARRIED]])


def merge_tasks(lines: int) -> int:
    """Number of tasks that merge so many lines."""
    return max(1, min(MANY_TASKS, -(-lines // FEW_LINES)), -(-lines // MOST_LINES))


def merge_lines(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Fold new lines into a current-lines table."""
    new = incoming.select(*CURRENT_COLUMNS)
    reports = new if current is None else current.select(*CURRENT_COLUMNS).unionByName(new)
    return current_lines(reports.repartition(merge_tasks(reports.count()), *NATURAL_KEY))


def _snapshots(spark: SparkSession, table: str) -> dict[int, bool]:
    """Snapshot numbers under ``table`` and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m:
            found[int(m.group(1))] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    finished = [version for version, done in _snapshots(spark, table).items() if done]
    if not finished:
        return None
    return spark.read.parquet(os.path.join(table, f"v={max(finished):06d}"))


def upsert_lines(spark: SparkSession, table: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into the current-lines table at ``table``; returns the new current lines."""
    current = read_current(spark, table)
    # A merge that stopped half way keeps its number; the next one takes a fresh one.
    next_version = max(_snapshots(spark, table), default=0) + 1
    target = os.path.join(table, f"v={next_version:06d}")
    merge_lines(current, incoming).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
