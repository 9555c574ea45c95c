"""Every query with reference SQL matches DuckDB over the dirty test tables."""

import os

import pytest

from tunetally.functions.compare import compare_frames, duckdb_result
from tunetally.plans import jobs
from tunetally.plans.reference_sql import BY_QUERY


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", [ "release_type_summary", "platform_country_matrix"])
def test_matches_reference_sql_on_smallest_scale(spark, small_dir, name):
    job = getattr(jobs, f"{name}_job")
    got = job(spark, small_dir).toPandas()
    ref = duckdb_result(BY_QUERY[name], small_dir)
    assert len(ref) > 0
    assert not compare_frames(got, ref)


@pytest.mark.parametrize("name", [ "song_rate_drivers", "catalog_rate", "release_type_yearly_trend"])
def test_no_line_is_shuffled_before_it_is_summed(spark, small_dir, name, monkeypatch):
    """Without broadcasts, every exchange above a scan of the lines has an aggregate in between."""
    monkeypatch.setattr(jobs, "stored_sales", jobs.sales)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = getattr(jobs, f"{name}_job")(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    above = None
    scans = 0
    for line in plan.splitlines():
        if "Exchange" in line:
            above = "exchange"
        elif "Aggregate" in line:
            above = "aggregate"
        elif "FileScan" in line:
            scans += 1
            assert above == "aggregate", plan
    assert scans
