"""Unsupervised clustering of failed runs by the text of their stderr logs."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import log_text
from runledger.functions.columns import ColumnLike, bind_once
from runledger.functions.states import FAILED, RUN_KEY
from runledger.functions.text import find_all
from runledger.operators.relational import literal_select
from runledger.workspace import materialize_with_metrics

_HASH_BUCKETS = 2048
_LOGS_PER_PARTITION = 1_000_000


def extract_failure_terms(content: ColumnLike) -> Column:
    """Extract the terms that describe a failure, each repeated according to its weight.

    Routine progress lines are ignored because they do not indicate the cause. The root-cause exception has
    the highest weight, followed by its message, then the first exception and the last error message.
    """

    def build_terms(exceptions: Column) -> Column:
        root_cause = F.try_element_at(exceptions, F.lit(-1))
        last_error = F.try_element_at(
            find_all(content, rf"(?dm)^{log_text.TIMESTAMP_PATTERN} ERROR (.*+)", 1),
            F.lit(-1),
        )
        weighted_terms = {
            "cause": (root_cause["exception_class"], 6),
            "message": (log_text.normalize_message(root_cause["message"]), 2),
            "first": (F.get(exceptions, 0)["exception_class"], 1),
            "error": (log_text.normalize_message(last_error), 1),
        }
        repeated = [
            F.array_repeat(F.concat_ws(":", F.lit(prefix), term), n)
            for prefix, (term, n) in weighted_terms.items()
        ]
        return F.concat(*repeated)

    return bind_once(log_text.extract_exceptions(content), build_terms)


def fit(
    terms_df: DataFrame, folder: str, max_clusters: int = 20, partitions: int = 1
) -> None:
    """Fit k-means on the ``symptoms`` column and save the model to a new ``folder``.

    Logs with identical terms are aggregated into one weighted point. The points have deterministic
    partitioning, a fixed order and integer coordinates, so the model does not depend on input partitioning.

    The origin is always included as a point. An unseen failure type is closer to it than to any known
    type, so such logs are not forced into an unrelated cluster.
    """
    origin = literal_select(terms_df.sparkSession, symptoms=[], logs=1)
    points = (
        terms_df.groupBy("symptoms").agg(F.count("*").alias("logs")).unionByName(origin)
    )
    points = points.repartition(partitions, "symptoms").sortWithinPartitions("symptoms")
    # The block solver fails when there are fewer distinct points than clusters.
    KMeans(k=max_clusters, weightCol="logs", seed=1, solver="row").fit(
        _hash_features(points)
    ).save(f"{folder}/kmeans")


def assign_clusters(terms_df: DataFrame, folder: str) -> DataFrame:
    """Add the ``cluster_id`` predicted by the saved model from the ``symptoms`` column."""
    model = KMeansModel.load(f"{folder}/kmeans").setPredictionCol("cluster_id")
    return model.transform(_hash_features(terms_df)).drop("features")


def cluster_failures(
    outcomes: DataFrame, logs: DataFrame, folder: str, max_clusters: int = 20
) -> DataFrame:
    """Cluster failed runs by their stderr logs and return each run's ``cluster_id`` and ``cluster_size``."""
    stderr = logs.filter((F.col("log_type") == "stderr") & (F.col("content") != ""))
    terms_df = stderr.select(
        *RUN_KEY, extract_failure_terms("content").alias("symptoms")
    )
    terms_df = terms_df.join(
        outcomes.filter(F.col("status") == FAILED).select(RUN_KEY), RUN_KEY
    )
    terms_df, metrics = materialize_with_metrics(
        terms_df, "symptoms", logs=F.count("*")
    )
    if metrics["logs"]:
        fit(
            terms_df,
            folder,
            max_clusters,
            partitions=1 + metrics["logs"] // _LOGS_PER_PARTITION,
        )
        clustered = assign_clusters(terms_df, folder)
    else:
        clustered = terms_df.withColumn("cluster_id", F.lit(0))
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    # Safe to broadcast: at most max_clusters rows.
    return clustered.join(F.broadcast(cluster_sizes), "cluster_id").select(
        *RUN_KEY, "cluster_id", "cluster_size"
    )


def _hash_features(terms_df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="symptoms", outputCol="features", numFeatures=_HASH_BUCKETS
    ).transform(terms_df)
