"""Tests for the ML models: holdout accuracy against simple baselines, data leakage, and model reuse."""

import json
import math
import random
from collections import Counter
from datetime import datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from runledger.functions.times import timestamp_literal
from runledger.models import log_clusters
from runledger.models.forecasts import predict_failure_risk
from runledger.models.log_templates import WILDCARD, assign_templates, learn_templates
from runledger.operators.outcomes import finished_runs
from runledger.plans import forecasts, logs
from runledger.sources.tables import read_tables
from tests.compare import assert_rows, query
from tests.rows import BASE_TIME, timestamp_at, make_df, make_poll

CUTOFF = datetime(2024, 1, 22)


def held_out(data_dir, label_expr):
    """Return each holdout run's label and baseline: the pre-cutoff mean for its job, or for all jobs as a fallback."""
    rows = query(
        data_dir,
        f"""
        WITH labelled AS (SELECT *, {label_expr} AS label FROM {{{{shared/runs_with_status}}}}),
        past AS (FROM labelled WHERE submitted_at < '{CUTOFF}' AND finished_at < '{CUTOFF}')
        SELECT application_id, job_run_id, label,
          coalesce((SELECT avg(label) FROM past WHERE job_name = later.job_name), (SELECT avg(label) FROM past))
        FROM labelled later WHERE submitted_at >= '{CUTOFF}'
        """,
    )
    return {row[:2]: row[2:] for row in rows}


def join_scores_with_labels(scores, holdout):
    """Return ``(label, prediction, baseline)`` for labelled runs, asserting that each holdout run is scored once."""
    assert sorted(score[:2] for score in scores) == sorted(holdout)
    samples = [
        (holdout[score[:2]][0], score[2], holdout[score[:2]][1]) for score in scores
    ]
    return [sample for sample in samples if sample[0] is not None]


def purity(cluster_label_pairs):
    """Return the fraction of samples that belong to the most frequent class in their cluster."""
    pair_counts = Counter(cluster_label_pairs)
    majority_counts = {
        cluster: count for (cluster, _), count in reversed(pair_counts.most_common())
    }
    return sum(majority_counts.values()) / pair_counts.total()


def test_failure_risk_auc_is_at_least_baseline(spark, typical_dir, tmp_path):
    scores = forecasts.failure_risk_model(
        spark, typical_dir, folder=str(tmp_path)
    ).collect()
    samples = join_scores_with_labels(
        scores,
        held_out(
            typical_dir, "CASE status WHEN 'FAILED' THEN 1 WHEN 'SUCCESS' THEN 0 END"
        ),
    )
    pairs = [(pos, neg) for pos in samples if pos[0] for neg in samples if not neg[0]]
    model_auc, baseline_auc = (
        mean((pos[i] > neg[i]) + (pos[i] == neg[i]) / 2 for pos, neg in pairs)
        for i in (1, 2)
    )
    assert model_auc >= baseline_auc
    assert all(0 <= score.risk <= 1 for score in scores)
    report = json.loads((tmp_path / "quality.json").read_text())
    assert (report["prediction"], report["baseline"]) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-3
    )


def test_duration_mae_is_at_most_two_percent_above_baseline(
    spark, typical_dir, tmp_path
):
    scores = forecasts.duration_model(
        spark, typical_dir, folder=str(tmp_path)
    ).collect()
    samples = join_scores_with_labels(
        scores,
        held_out(
            typical_dir, "CASE status WHEN 'SUCCESS' THEN ln(greatest(seconds, 1)) END"
        ),
    )
    model_mae = mean(
        abs(math.log(predicted) - actual) for actual, predicted, _ in samples
    )
    baseline_mae = mean(abs(baseline - actual) for actual, _, baseline in samples)
    assert model_mae <= 1.02 * baseline_mae
    report = json.loads((tmp_path / "quality.json").read_text())
    assert (report["prediction"], report["baseline"]) == pytest.approx(
        (model_mae, baseline_mae), abs=1e-3
    )


def test_predicted_durations_are_finite_for_edge_case_runs(spark, awkward_dir):
    scores = forecasts.duration_model(spark, awkward_dir).collect()
    assert all(
        1 <= seconds < math.inf
        for _, seconds, _ in join_scores_with_labels(scores, held_out(awkward_dir, "0"))
    )


def test_failure_risk_has_no_leakage_from_polls_after_cutoff(
    spark, awkward_dir, tmp_path
):
    runs_df, polls_df, tasks_df = read_tables(
        spark, awkward_dir, "job_runs", "run_polls", "task_runs"
    )
    expected_df = predict_failure_risk(
        runs_df,
        polls_df.filter(F.col("polled_at") < timestamp_literal(CUTOFF)),
        tasks_df,
        CUTOFF,
        str(tmp_path),
    )
    assert_rows(forecasts.failure_risk_model(spark, awkward_dir), expected_df.collect())


@pytest.mark.parametrize("ending", ["RUNNING", "SUCCESS"])
def test_scores_new_runs_with_empty_or_single_class_training_data(
    spark, tmp_path, ending
):
    runs_df = make_df(
        spark, "job_runs", {}, {"job_run_id": "new", "submitted_at": timestamp_at(100)}
    )
    polls_df = make_df(spark, "run_polls", make_poll(1, ending))
    tasks_df = make_df(spark, "task_runs", {"task_id": 1})
    (prediction,) = predict_failure_risk(
        runs_df, polls_df, tasks_df, timestamp_at(50), str(tmp_path)
    ).collect()
    assert 0 <= prediction.risk <= 0.5


def test_clusters_match_root_causes_regardless_of_partitioning(
    spark, typical_dir, tmp_path
):
    clustered_rows = logs.failure_log_clusters(spark, typical_dir).collect()
    causes = query(
        typical_dir, "FROM {{failure_root_causes}} WHERE evidence <> 'no_log'"
    )
    cluster_by_run = {row[:2]: row.cluster_id for row in clustered_rows}
    cluster_sizes = Counter(cluster_by_run.values())
    assert sorted(row[:2] for row in clustered_rows) == sorted(
        cause[:2] for cause in causes
    )
    assert all(
        0 <= row.cluster_id < 20 and row.cluster_size == cluster_sizes[row.cluster_id]
        for row in clustered_rows
    )
    assert (
        purity((cluster_by_run[cause[:2]], cause[2]) for cause in causes if cause[2])
        >= 0.95
    )

    polls_df, logs_df = read_tables(spark, typical_dir, "run_polls", "driver_logs")
    assert_rows(
        log_clusters.cluster_failures(
            finished_runs(polls_df), logs_df.repartition(5), str(tmp_path)
        ),
        clustered_rows,
    )
    stderr_df = logs_df.filter("log_type = 'stderr' AND content <> ''")
    inference_df = stderr_df.withColumn(
        "symptoms", log_clusters.extract_failure_terms("content")
    )
    assigned_clusters = {
        row[:2]: row.cluster_id
        for row in log_clusters.assign_clusters(inference_df, str(tmp_path)).collect()
    }
    assert cluster_by_run.items() <= assigned_clusters.items()


def test_clustering_separates_twenty_causes_with_random_messages(spark, tmp_path):
    rng, log_rows = random.Random(7), []
    for run_id in range(600):
        wrapper = rng.choice("ABC")
        message = "".join(rng.choices("abcdef", k=8))
        content = f"x.{wrapper}Exception: gave up\nCaused by: y.Kind{run_id % 20}Error: {message}"
        log_rows.append({"job_run_id": str(run_id), "content": content})
    outcomes_df = finished_runs(
        make_df(
            spark,
            "run_polls",
            *[make_poll(0, "FAILED", run=log["job_run_id"]) for log in log_rows],
        )
    )
    clustered_rows = log_clusters.cluster_failures(
        outcomes_df, make_df(spark, "driver_logs", *log_rows), str(tmp_path)
    ).collect()
    assert (
        purity((row.cluster_id, int(row.job_run_id) % 20) for row in clustered_rows)
        >= 0.9
    )


def test_clustering_handles_single_log_and_empty_input(spark, empty_dir, tmp_path):
    outcomes_df = finished_runs(make_df(spark, "run_polls", make_poll(0, "FAILED")))
    clustered_df = log_clusters.cluster_failures(
        outcomes_df, make_df(spark, "driver_logs", {"content": "\n"}), str(tmp_path)
    )
    assert_rows(clustered_df, [("app", "run", 0, 1)])
    assert logs.failure_log_clusters(spark, empty_dir).count() == 0


def test_known_templates_are_recovered(spark):
    names = ["zone", "amount", "device", "grade", "tier"]
    params_by_template = {
        "INFO Planner: filter on <*>: <*> groups skipped": [
            (name, str(i)) for i, name in enumerate(names)
        ],
        "INFO Planner: reading <*> of <*>": [("3", "'a table'"), ("40", "'other'")],
        "INFO Session: session opened": [()],
        "INFO Session: session closed": [()],
        "\tat <*>(Job.java:<*>)": [(f"a.Job.{name}", "7") for name in names],
    }
    expected = [
        (template, values)
        for template, param_sets in params_by_template.items()
        for values in param_sets
    ]
    lines = [template.replace(WILDCARD, "%s") % values for template, values in expected]
    content = "\n".join(
        f"{BASE_TIME:%y/%m/%d %H:%M:%S} {line}" if line.startswith("INFO") else line
        for line in lines
    )
    logs_df = make_df(spark, "driver_logs", {"content": content})
    assert_rows(
        assign_templates(logs_df, learn_templates(logs_df)).select(
            "template", "parameters"
        ),
        expected,
    )


def test_every_line_can_be_rebuilt_from_its_template(spark, data_dir):
    def remove_whitespace(text):
        return "".join(text.split())

    lines = query(
        data_dir,
        r"""
        SELECT application_id, job_run_id, log_type, generate_subscripts(lines, 1),
          regexp_replace(unnest(lines), '^\d\d/\d\d/\d\d \d\d:\d\d:\d\d ', '')
        FROM (SELECT *, string_split(regexp_replace(content, '\n\z', ''), chr(10)) AS lines FROM driver_logs)
        WHERE content <> ''
        """,
    )
    rebuilt_lines = [
        (
            *line[:4],
            remove_whitespace(
                line.template.replace("%", "%%").replace(WILDCARD, "%s")
                % tuple(line.parameters)
            ),
        )
        for line in logs.log_template_mining(spark, data_dir).collect()
    ]
    assert sorted(rebuilt_lines) == sorted(
        (*line[:4], remove_whitespace(line[4])) for line in lines
    )
