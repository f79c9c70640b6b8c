"""Predict failure risk and duration at submission time, using a time-based train/test split.

Training uses only runs submitted and polls recorded before the cutoff. Later polls are used only for
the evaluation report, which is logged and written to ``quality.json`` in the model directory.
"""

import json
import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.states import FAILED, RUN_KEY, SUCCESS
from runledger.functions.times import timestamp_literal, seconds_between
from runledger.models.run_model import RunModel, Target
from runledger.operators.joins import lookup_join
from runledger.operators.outcomes import finished_runs
from runledger.sources import files

_LOG = logging.getLogger(__name__)
_PREDICTORS = ["prediction", "baseline"]
_SCORE_DIGITS = 5


def _log_odds(chance: Column) -> Column:
    chance = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(chance / (1 - chance))


FAILURE = Target(
    family="binomial",
    label=lambda: F.when(F.col("status") == FAILED, 1.0).when(
        F.col("status") == SUCCESS, 0.0
    ),
    traits=lambda: {
        "is_sql": F.col("kind") == "sql",
        "is_ad_hoc": F.col("task_id").isNull(),
        "is_rerun": F.col("rerun_of").isNotNull(),
    },
    relative=False,
    link=_log_odds,
    fleet_weight=4.0,
    without_history=0.5,
)
LOG_DURATION = Target(
    family="gaussian",
    label=lambda: F.when(
        F.col("status") == SUCCESS,
        F.log(F.greatest(seconds_between("submitted_at", "finished_at"), F.lit(1.0))),
    ),
    # Features that are constant within a job, such as kind, generalize poorly to new jobs when trained on few jobs.
    traits=dict,
    relative=True,
    link=lambda mean: mean,
    fleet_weight=0.25,
    without_history=0.0,
)


def predict_failure_risk(
    runs: DataFrame, polls: DataFrame, tasks: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Predict the failure ``risk`` of every run submitted at or after the cutoff. Evaluated by ROC AUC."""
    runs = lookup_join(runs, tasks.select("task_id", "rerun_of"), ["task_id"])
    scored = _train_and_score(FAILURE, runs, polls, cutoff, folder, area_under_roc)
    return scored.select(*RUN_KEY, F.col("prediction").alias("risk"))


def predict_duration(
    runs: DataFrame, polls: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Return ``predicted_seconds`` for every run submitted at or after the cutoff. Evaluated by MAE of log duration."""
    scored = _train_and_score(
        LOG_DURATION, runs, polls, cutoff, folder, mean_absolute_error
    )
    return scored.select(
        *RUN_KEY, F.greatest(F.exp("prediction"), F.lit(1.0)).alias("predicted_seconds")
    )


def area_under_roc(labelled: DataFrame) -> dict[str, float | None]:
    """Compute model and baseline ROC AUC: the probability that a failed run scores above a successful one.

    Scores are rounded first to bound the number of rows in the ranking window.
    """
    score_counts = (
        labelled.unpivot("label", _PREDICTORS, "predictor", "score")
        .groupBy("predictor", F.round("score", _SCORE_DIGITS).alias("score"))
        .agg(
            F.sum("label").alias("failed"), F.sum(1 - F.col("label")).alias("succeeded")
        )
    )
    negatives_below = (
        F.sum("succeeded").over(Window.partitionBy("predictor").orderBy("score"))
        - F.col("succeeded") / 2
    )
    auc = F.try_divide(
        F.sum(F.col("failed") * F.col("beaten")), F.sum("failed") * F.sum("succeeded")
    )
    auc_by_predictor = (
        score_counts.withColumn("beaten", negatives_below).groupBy("predictor").agg(auc)
    )
    return dict.fromkeys(_PREDICTORS) | dict(auc_by_predictor.take(len(_PREDICTORS)))


def mean_absolute_error(labelled: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and the baseline."""
    errors = [
        F.avg(F.abs(F.col(name) - F.col("label"))).alias(name) for name in _PREDICTORS
    ]
    return labelled.agg(*errors).first().asDict()


def _train_and_score(
    target: Target,
    runs: DataFrame,
    polls: DataFrame,
    cutoff: datetime,
    folder: str,
    metric_fn: Callable[[DataFrame], dict],
) -> DataFrame:
    spark = runs.sparkSession
    before_cutoff = F.col("submitted_at") < timestamp_literal(cutoff)
    training_outcomes = finished_runs(
        polls.filter(F.col("polled_at") < timestamp_literal(cutoff))
    )
    RunModel.fit(target, runs.filter(before_cutoff), training_outcomes, folder)
    scored = files.write_and_read_back(
        RunModel(spark, target, folder).score(runs.filter(~before_cutoff)),
        f"{folder}/scores",
    )

    labelled = (
        scored.join(finished_runs(polls), RUN_KEY)
        .withColumn("label", target.label())
        .dropna(subset="label")
    )
    report = json.dumps({"measure": metric_fn.__name__, **metric_fn(labelled)})
    files.write_text(spark, f"{folder}/quality.json", report)
    _LOG.info("Quality of the model in %s: %s", folder, report)
    return scored
