"""Tests for physical plan and workspace properties that matter on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from runledger.operators import graphs
from runledger.operators.joins import broadcast_if_small, lookup_join
from runledger.operators.outcomes import finished_runs
from runledger.operators.poll_blocks import poll_blocks
from runledger.operators.sequences import Sequences
from runledger.plans import all_plans
from runledger.session import scoped_settings
from runledger.sources.tables import read_table
from runledger.workspace import CHECKPOINT_DIR_KEY, materialize, get_workspace_root
from tests.awkward import write_tables
from tests.compare import get_physical_plan
from tests.rows import make_row


def test_finished_runs_pushes_down_state_filter_and_aggregates_before_shuffle(
    spark, tiny_dir
):
    plan = get_physical_plan(finished_runs(read_table(spark, tiny_dir, "run_polls")))
    assert "PushedFilters: [In(state" in plan and "received_at" not in plan
    assert (
        plan.count("Exchange"),
        plan.count("HashAggregate"),
        plan.count("Sort"),
    ) == (1, 2, 0)


def test_poll_blocks_avoids_sort(spark, tiny_dir):
    plan = get_physical_plan(
        poll_blocks(read_table(spark, tiny_dir, "run_polls"), ["received_at"])
    )
    assert (
        plan.count("Exchange"),
        plan.count("Sort"),
        plan.count("ObjectHashAggregate"),
    ) == (1, 0, 0)


@pytest.mark.parametrize(
    ("name", "wanted", "unwanted"),
    [
        ("table_peek", "TakeOrderedAndProject", "Exchange"),
        ("result_preview", "TakeOrderedAndProject", "Exchange"),
        ("slowest_runs", "row_number(), 5, Partial", "sql_text"),
        ("log_search_context", "Generate", "Exchange"),
        ("log_stage_metrics", "Generate", "Exchange"),
        ("printed_result_cells", "Generate", "Exchange"),
        ("sql_fingerprints", "regexp_replace", "Python"),
        ("split_sql_statements", "Generate", "Join"),
        ("stuck_runs", "Subquery", "NestedLoop"),
        ("overlapping_runs", "Window", "NestedLoop"),
    ],
)
def test_plan_shape(spark, tiny_dir, capsys, name, wanted, unwanted):
    all_plans()[name](spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert wanted in plan and unwanted not in plan


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    with scoped_settings(spark, skew_join_conf):
        joined_df = lookup_join(
            skewed_df,
            skewed_df.groupBy("key").agg(F.max("value").alias("top")),
            ["key"],
        )
        max_counts_df = joined_df.groupBy("key").agg(
            F.count_if(F.col("value") == F.col("top")).alias("n")
        )
        assert {row.n for row in max_counts_df.collect()} == {1}
    assert "skew=true" in get_physical_plan(max_counts_df)


def test_long_sequence_is_distributed_across_partitions(spark):
    df = spark.range(80_000).withColumn("key", F.lit("hot"))
    sequences = Sequences(["key"], ["id"], F.floor(F.col("id") / 500))
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lagged_df = sequences.look_back(
            df, 1, lambda window: {"previous": F.lag("id").over(window)}
        )
        partition_counts = (
            lagged_df.groupBy(F.spark_partition_id())
            .agg(F.count("previous").alias("n"))
            .collect()
        )
    assert (
        sum(row.n for row in partition_counts) == 79_999
        and max(row.n for row in partition_counts) < 20_000
    )


def test_broadcast_if_small_respects_row_limit(spark):
    def get_join_plan(max_rows):
        return get_physical_plan(
            spark.range(99).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(10) and "Broadcast" not in get_join_plan(9)


def test_find_roots_resolves_long_chain_in_few_iterations(spark):
    roots_df = graphs.find_roots(
        spark.range(1000).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert roots_df.filter("root = 0 AND depth = node").count() == 1000
    assert len({file.split("/")[-2] for file in roots_df.inputFiles()}) <= 11


def test_long_strings_do_not_cause_stack_overflow(spark, tmp_path):
    sql = (
        "INSERT INTO a.b SELECT x FROM a.c WHERE y IN ("
        + "'it\\'s', -1, /* * */ " * 30_000
        + "2)"
    )
    conf = "--conf key=" + 'a"b c"' * 30_000
    data_dir = write_tables(
        tmp_path, {"job_runs": [make_row("job_runs", sql_text=sql, spark_conf=conf)]}
    )
    plans = all_plans()
    assert plans["split_sql_statements"](spark, data_dir).first().statement == sql
    assert (
        plans["sql_fingerprints"](spark, data_dir)
        .first()
        .fingerprint.endswith("-?, -?)")
    )
    assert plans["table_lineage_edges"](spark, data_dir).first()[:2] == ("a.c", "a.b")
    assert (
        plans["effective_settings"](spark, data_dir).filter("key = 'key'").first().value
        == "ab c" * 30_000
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1), "test").inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in file


def test_workspace_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_workspace_root(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_workspace_root(make_stub_session("yarn"))
