"""Predict a target variable for a run at submission time from its job's history and its own settings.

The starting point is the per-job mean, shrunk towards the global mean when the job has few runs.
A generalized linear model uses it as an offset and adjusts for the individual run, which may request
less memory than usual or rerun a failed task. Per-job statistics are stored in a table rather than as
model coefficients, so the number of jobs is not limited by the memory of one machine.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.settings import parse_core_count, parse_memory_gib, get_setting
from runledger.functions.states import RUN_KEY
from runledger.operators.joins import lookup_join
from runledger.operators.outcomes import deduplicate_runs
from runledger.operators.settings import with_settings
from runledger.sources import files
from runledger.workspace import cached, materialize_with_metrics

# L2 regularization strength, expressed as an equivalent number of training runs.
_REGULARIZATION_RUNS = 10


@dataclass(frozen=True)
class Target:
    """Specification of a prediction target.

    ``label`` is null for runs excluded from training. ``traits`` defines the features used in addition to
    the run's settings; if ``relative`` is set, each feature is centered on its per-job mean.
    ``fleet_weight`` is the smoothing weight of the global mean, expressed as a number of runs.
    ``without_history`` is the fallback prediction when there is no training data.
    """

    family: str
    label: Callable[[], Column]
    traits: Callable[[], dict[str, Column]]
    relative: bool
    link: Callable[[Column], Column]
    fleet_weight: float
    without_history: float


def _setting_features() -> dict[str, Column]:
    """Return executor cores and memory as log2 ratios to the defaults. Unknown sizes are later imputed as the default."""
    return {
        "executor_cores": F.log2(
            parse_core_count(get_setting("settings", "spark.executor.cores")) / 4
        ),
        "executor_memory": F.log2(
            parse_memory_gib(get_setting("settings", "spark.executor.memory")) / 16
        ),
    }


class RunModel:
    """A fitted model, loaded from the directory written by :meth:`fit`."""

    def __init__(self, spark: SparkSession, target: Target, folder: str) -> None:
        self._target = target
        self._fleet = json.loads(files.read_text(spark, f"{folder}/fleet.json"))
        self._jobs = spark.read.parquet(f"{folder}/jobs")
        self._regression = None
        if self._fleet["runs"]:
            self._regression = GeneralizedLinearRegressionModel.load(
                f"{folder}/regression"
            )

    @staticmethod
    def fit(target: Target, runs: DataFrame, outcomes: DataFrame, folder: str) -> None:
        """Train on runs and their outcomes, and save the model to a new ``folder``."""
        features_df, feature_cols = _with_numeric_features(runs, target)
        numeric_cols = ["label", *feature_cols]
        labelled = (
            features_df.join(outcomes, RUN_KEY)
            .withColumn("label", target.label())
            .dropna(subset="label")
        )
        examples, global_stats = materialize_with_metrics(
            labelled.select("job_name", *numeric_cols),
            "examples",
            runs=F.count("*"),
            mean=F.coalesce(F.avg("label"), F.lit(target.without_history)),
        )
        sums = [F.sum(name).alias(f"job_{name}") for name in numeric_cols]
        job_stats = files.write_and_read_back(
            examples.groupBy("job_name").agg(F.count("*").alias("job_runs"), *sums),
            f"{folder}/jobs",
        )
        if global_stats["runs"]:
            # Use leave-one-out job totals to avoid target leakage; a new run is not in its job's totals either.
            leave_one_out_sums = {
                f"job_{name}": F.col(f"job_{name}") - F.col(name)
                for name in numeric_cols
            }
            leave_one_out_df = lookup_join(
                examples, job_stats, ["job_name"]
            ).withColumns({**leave_one_out_sums, "job_runs": F.col("job_runs") - 1})
            train_df = _with_feature_vector(
                leave_one_out_df, feature_cols, target, global_stats["mean"]
            ).select("label", "features", "offset")
            regression = GeneralizedLinearRegression(
                family=target.family,
                offsetCol="offset",
                regParam=_REGULARIZATION_RUNS / global_stats["runs"],
                tol=1e-3,
            )
            with cached(train_df):
                regression.fit(train_df).save(f"{folder}/regression")
        files.write_text(
            runs.sparkSession, f"{folder}/fleet.json", json.dumps(global_stats)
        )

    def score(self, runs: DataFrame) -> DataFrame:
        """Return each run's ``prediction`` and ``baseline`` (unsmoothed job mean, or global mean for unseen jobs)."""
        features_df, feature_cols = _with_numeric_features(runs, self._target)
        global_mean = self._fleet["mean"]
        assembled = _with_feature_vector(
            lookup_join(features_df, self._jobs, ["job_name"]),
            feature_cols,
            self._target,
            global_mean,
        )
        baseline = F.coalesce(
            F.col("job_label") / F.col("job_runs"), F.lit(global_mean)
        )
        if self._regression:
            scored = self._regression.transform(assembled)
        else:
            scored = assembled.withColumn("prediction", baseline)
        return scored.select(
            *RUN_KEY, "submitted_at", "prediction", baseline.alias("baseline")
        )


def _with_numeric_features(
    runs: DataFrame, target: Target
) -> tuple[DataFrame, list[str]]:
    """Return deduplicated runs with numeric feature columns (nulls filled with 0), and the names of those columns."""
    setting_features = _setting_features()
    extra_features = target.traits()
    feature_cols = [*setting_features, *extra_features]
    features_df = deduplicate_runs(
        with_settings(runs, setting_features).withColumns(extra_features)
    )
    return (
        features_df.withColumns(
            {name: F.zeroifnull(F.col(name).cast("double")) for name in feature_cols}
        ),
        feature_cols,
    )


def _with_feature_vector(
    runs: DataFrame, feature_cols: list[str], target: Target, global_mean: float
) -> DataFrame:
    total_weight = F.zeroifnull("job_runs") + target.fleet_weight
    smoothed_mean = (
        F.zeroifnull("job_label") + target.fleet_weight * global_mean
    ) / total_weight
    feature_centers = {
        name: F.zeroifnull(f"job_{name}") / total_weight if target.relative else 0
        for name in feature_cols
    }
    features = array_to_vector(
        F.array(*[F.col(name) - feature_centers[name] for name in feature_cols])
    )
    return runs.withColumns(
        {"offset": target.link(smoothed_mean), "features": features}
    )
