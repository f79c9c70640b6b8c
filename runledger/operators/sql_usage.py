"""Analysis of the SQL submitted by runs: statements, query fingerprints and table lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import sql_text
from runledger.functions.states import RUN_KEY, SUCCESS
from runledger.operators.graphs import shortest_paths
from runledger.operators.sequences import Sequences

_EDGE_KEY = ["source_table", "target_table"]
_GOOD_END, _READ, _LOAD = range(3)


def extract_statements(runs_df: DataFrame, udtf_name: str) -> DataFrame:
    """Return one row per run and statement. ``udtf_name`` is a registered table function that splits the SQL text."""
    scripts_df = _filter_sql_runs(runs_df).select(*RUN_KEY, "sql_text").distinct()
    query = f"SELECT application_id, job_run_id, piece.* FROM {{scripts}}, LATERAL {udtf_name}(sql_text) AS piece"
    return runs_df.sparkSession.sql(query, scripts=scripts_df)


def summarize_fingerprints(runs_df: DataFrame, udf_name: str) -> DataFrame:
    """Count runs, distinct SQL texts and jobs per fingerprint, as computed by the registered function ``udf_name``."""
    sql_counts_df = (
        _filter_sql_runs(runs_df)
        .groupBy("sql_text", "job_name")
        .agg(F.count_distinct(*RUN_KEY).alias("runs"))
    )
    return (
        runs_df.sparkSession.sql(
            f"SELECT *, {udf_name}(sql_text) AS fingerprint FROM {{texts}}",
            texts=sql_counts_df,
        )
        .withColumn("digest", F.sha2("sql_text", 256))
        .groupBy("fingerprint")
        .agg(
            F.sum("runs").alias("runs"),
            F.count_distinct("digest").alias("variants"),
            F.count_distinct("job_name").alias("jobs"),
        )
    )


def staging_hazards(runs_df: DataFrame) -> DataFrame:
    """Count runs per job whose SQL is unsafe to embed in a single-line string literal in a staged script.

    A line break terminates the literal, and a backslash goes through an unintended extra round of unescaping.
    Only affected jobs are returned.
    """
    text = F.col("sql_text")
    hazard_flags = {
        "line_break_runs": text.contains("\n") | text.contains("\r"),
        "backslash_runs": text.contains("\\"),
    }
    is_affected = F.col("line_break_runs") | F.col("backslash_runs")
    return (
        _filter_sql_runs(runs_df.filter(F.col("kind") == "sql"))
        .withColumns(hazard_flags)
        .select(*RUN_KEY, "job_name", "submitted_at", *hazard_flags)
        .distinct()
        .groupBy("job_name")
        .agg(
            F.count("*").alias("sql_runs"),
            *[F.count_if(name).alias(name) for name in hazard_flags],
            F.max(F.when(is_affected, F.col("submitted_at"))).alias("last_affected_at"),
        )
        .dropna(subset="last_affected_at")
    )


def table_links(runs_df: DataFrame) -> DataFrame:
    """Return lineage edges from each table that a run's SQL reads to each table it writes."""
    run_counts_df = (
        _extract_table_references(runs_df, *RUN_KEY, "job_name", "submitted_at")
        .groupBy("sources", "targets", "job_name")
        .agg(
            F.count("*").alias("runs"), F.max("submitted_at").alias("last_submitted_at")
        )
    )
    return (
        _links(run_counts_df)
        .groupBy(_EDGE_KEY)
        .agg(
            F.sum("runs").alias("runs"),
            F.count_distinct("job_name").alias("jobs"),
            F.max("last_submitted_at").alias("last_submitted_at"),
        )
    )


def downstream_tables(runs_df: DataFrame) -> DataFrame:
    """Return the transitive closure of table lineage, with the minimum ``hops`` and a circular dependency flag."""
    paths_df = shortest_paths(
        _links(_extract_table_references(runs_df))
        .select(_EDGE_KEY)
        .toDF("source", "target")
    )
    table_pair_window = Window.partitionBy(
        F.least("source", "target"), F.greatest("source", "target")
    )
    return paths_df.select(
        F.col("source").alias("source_table"),
        F.col("target").alias("downstream_table"),
        "hops",
        (F.count("*").over(table_pair_window) == 2).alias("circular"),
    )


def stale_inputs(runs_with_status_df: DataFrame) -> DataFrame:
    """Find each successful run's input tables whose latest load had not succeeded when the run was submitted.

    A run loads the tables it writes, and reads any others it references. The latest load is the last one submitted
    strictly before the reading run. As of that run's submission, ``load_status`` is the load's outcome or
    ``UNFINISHED``, and ``last_good_at`` is the latest finish time of any successful load. Loads and reads are
    processed as one timeline per table, which avoids a many-to-many join on heavily used tables.
    """
    is_success = F.col("status") == SUCCESS
    is_load = F.col("loads")
    targets = sql_text.extract_tables_written("sql_text")
    table_refs_df = (
        _filter_sql_runs(runs_with_status_df)
        .withColumns(
            {
                "targets": targets,
                "tables": F.array_union(
                    sql_text.extract_tables_read("sql_text"), targets
                ),
            }
        )
        .select(
            *RUN_KEY,
            "submitted_at",
            "status",
            "finished_at",
            "targets",
            F.explode_outer("tables").alias("table"),
        )
        .withColumn("loads", F.array_contains("targets", F.col("table")))
    )
    # Break timestamp ties in this order: load completion, read, load submission.
    event_times = {
        _GOOD_END: F.when(is_load & is_success, F.col("finished_at")),
        _READ: F.when(~is_load & is_success, F.col("submitted_at")),
        _LOAD: F.when(is_load, F.col("submitted_at")),
    }
    event_type = F.col("event")
    events_df = table_refs_df.select(
        "*", F.posexplode(F.array(*event_times.values())).alias("event", "at")
    ).dropna(subset="at")
    load_exprs = {
        "load": F.when(
            event_type == _LOAD,
            F.struct("submitted_at", *RUN_KEY, "status", "finished_at"),
        ),
        "last_good_at": F.when(event_type == _GOOD_END, F.col("at")),
    }
    timelines = Sequences.over_time(["table"], "at", "event", *RUN_KEY)
    as_of_df = timelines.carry(
        events_df, {name: (F.max, expr) for name, expr in load_exprs.items()}
    ).withColumns(
        {
            name: F.greatest(name, F.max(expr).over(timelines.inside))
            for name, expr in load_exprs.items()
        }
    )
    load_status = F.when(
        F.col("load.finished_at") <= F.col("at"), F.col("load.status")
    ).otherwise("UNFINISHED")
    return as_of_df.filter(
        (event_type == _READ) & F.isnotnull("load") & (load_status != SUCCESS)
    ).select(
        *RUN_KEY,
        F.col("table").alias("source_table"),
        F.col("load.application_id").alias("load_application_id"),
        F.col("load.job_run_id").alias("load_run_id"),
        load_status.alias("load_status"),
        "last_good_at",
    )


def _filter_sql_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(F.col("sql_text").isNotNull())


def _extract_table_references(runs_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` and the arrays of tables read and written."""
    sources = sql_text.extract_tables_read("sql_text")
    targets = sql_text.extract_tables_written("sql_text")
    return (
        _filter_sql_runs(runs_df)
        .select(*columns, sources.alias("sources"), targets.alias("targets"))
        .distinct()
    )


def _links(table_refs_df: DataFrame) -> DataFrame:
    return (
        table_refs_df.withColumn("target_table", F.explode_outer("targets"))
        .withColumn("source_table", F.explode_outer("sources"))
        .filter(F.col("source_table") != F.col("target_table"))
    )
