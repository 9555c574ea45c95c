"""Restatement merges and the two streams: laws over batches, orders and restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from tunetally.operators.restatements import CURRENT_COLUMNS, current_lines, merge_lines, upsert_lines
from tunetally.sources.tables import read_table


def _sorted(df):
    rows = [tuple(r) for r in df.select(*sorted(df.columns)).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_merge_order_and_replay_do_not_matter(spark, small_dir):
    from tunetally.session import checkpoint_dir

    checkpoint_dir(spark)
    lines = read_table(spark, small_dir, "royalty_lines")
    at_once = current_lines(lines)
    current = None
    # Merge four groups of files, newest group first; checkpoints keep the plan short.
    for group in (3, 1, 0, 2):
        current = merge_lines(current, lines.filter(F.col("file_id") % 4 == group)).checkpoint()
    assert _sorted(current) == _sorted(at_once)
    assert _sorted(merge_lines(at_once, lines)) == _sorted(at_once)


def test_upsert_snapshots(spark, small_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="current-"), "lines")
    lines = read_table(spark, small_dir, "royalty_lines")
    first = upsert_lines(spark, table, lines.filter("file_id % 2 = 0"))
    second = upsert_lines(spark, table, lines.filter("file_id % 2 = 1"))
    assert set(first.columns) == set(CURRENT_COLUMNS)
    assert _sorted(second) == _sorted(current_lines(lines))
    assert _sorted(upsert_lines(spark, table, lines)) == _sorted(second)


def _split_source(spark, small_dir, parts):
    """Copy the line table into several Parquet files so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    lines = read_table(spark, small_dir, "royalty_lines")
    chunks = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        lines.filter(F.col("row_order") % parts == i).coalesce(1).write.parquet(path)
        chunks.append(path)
    return folder, chunks, lines
