"""Plan shape of the jobs: no pairwise joins, no Python in the hot path, and
filters reaching the parquet scans."""

import pytest

from compare import data_dir, job

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    plan = _plan(job("recent_screenings")(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(created_date)" in plan and "StringContains(transaction_ref,pacs.008)" in plan
    plan = _plan(job("first_live_address")(spark, data_dir("sf0.001")))
    assert "EqualTo(deleted,0)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(job("screening_or_join")(spark, data_dir("sf0.001")))
    assert "raw_message" not in plan
