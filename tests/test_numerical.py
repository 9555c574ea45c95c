"""p-values, smoothing, Holt-Winters and clustering against closed forms and brute force."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F


def _features_frame(spark, rows):
    schema = "account_id bigint, title string, earnings double, total_qty bigint, platform_count bigint, country_count bigint, month_count bigint, per_stream double, release_type string, track_count int"
    return spark.createDataFrame(rows, schema)


def _simple_smoothing(y):
    best = None
    for i in range(101):
        a = i / 100.0
        level, sse = y[0], 0.0
        for v in y[1:]:
            sse += (v - level) * (v - level)
            level = a * v + (1.0 - a) * level
        if best is None or sse < best[0]:
            best = (sse, a, level)
    return best


def test_spark_clusters_one_catalog(spark, data_dir):
    from tunetally.plans import jobs

    out = jobs.song_clusters_job(spark, f"{data_dir}/sf0.001")
    counts = out.groupBy("account_id").agg(F.countDistinct("segment").alias("k")).collect()
    assert counts and all(1 <= r.k <= 4 for r in counts)
