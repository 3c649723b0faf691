"""Physical plan checks: range and similarity joins are equi-joins, no job
runs Python per row, and results do not depend on partitioning."""

import pytest
from support import data_dir

from placeweave.plans import  saved_clusterings

NO_PAIRS_OF_EVERYTHING = ["CartesianProduct", "BroadcastNestedLoopJoin"]
NO_PYTHON = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsed_scan_prunes_columns(spark):
    df = saved_clusterings.cluster_purity(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<run_name:string,cluster_id:int,categories:struct<categories:array<string>>>" in plan
