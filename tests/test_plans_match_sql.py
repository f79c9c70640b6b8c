"""Tests that every plan with a SQL equivalent matches DuckDB on typical, edge-case and empty tables."""

import re
from importlib import resources

import pytest

from runledger import plans
from tests.compare import assert_matches_sql, get_physical_plan

SQL_FILES = [
    file.name for file in (resources.files(plans) / "sql").iterdir() if file.is_file()
]


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of each written or checkpointed DataFrame, since its lineage is lost when read back."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: captured_plans.append(get_physical_plan(df))
            or original_write(df)
        ),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_plans.append(get_physical_plan(df))
        or original_checkpoint(df),
    )
    return captured_plans


@pytest.mark.parametrize(
    "name", sorted(file.removesuffix(".sql") for file in SQL_FILES)
)
def test_plan_matches_reference_sql(spark, data_dir, stored_plans, name):
    result_df = plans.all_plans()[name](spark, data_dir)
    assert_matches_sql(result_df, plans.duckdb_sql(name), data_dir)
    for plan in (*stored_plans, get_physical_plan(result_df)):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_captures_physical_plan_of_materialized_result(spark, tiny_dir, stored_plans):
    assert "Aggregate" not in get_physical_plan(
        plans.all_plans()["run_outcomes"](spark, tiny_dir)
    )
    assert any("Aggregate" in plan for plan in stored_plans)
