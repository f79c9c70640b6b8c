"""Parse and analyze driver logs. Inputs use the ``driver_logs`` schema: one row per run and log type.

Each log is stored as a single string and parsed within its row. Only the small extracted results are
shuffled, never the full text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import log_text
from runledger.functions.columns import bind_once, positions_where
from runledger.functions.states import FAILED, RUN_KEY
from runledger.functions.text import split_lines

_TABLE_BORDER_PATTERN = r"(?dm)^\+(?:-++\+)++$"


def log_records(logs: DataFrame) -> DataFrame:
    """Parse stderr into one row per log record: a header line plus continuation lines, such as a stack trace.

    Lines before the first header form a record with a null timestamp, level and logger.
    """

    def split_records(lines: Column) -> Column:
        header_positions = positions_where(
            lines, lambda line: line.rlike(log_text.HEADER_PATTERN)
        )

        def build_record(starts: Column, start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(lines) + 1)
            text = F.array_join(F.slice(lines, start, end - start), "\n")
            return F.struct(
                start.alias("line_no"),
                (end - start).alias("line_count"),
                text.alias("text"),
            )

        record_starts = F.array_prepend(F.array_remove(header_positions, 1), 1)
        return bind_once(
            record_starts,
            lambda starts: F.transform(
                starts, lambda start, i: build_record(starts, start, i)
            ),
        )

    has_header = (F.col("line_no") > 1) | F.col("text").rlike(log_text.HEADER_PATTERN)
    fields = F.col("fields")
    return (
        _filter_by_log_type(logs, "stderr")
        .select(*RUN_KEY, F.inline(bind_once(split_lines("content"), split_records)))
        # Date, time, level, logger and message are separated by single spaces.
        .withColumn("fields", F.when(has_header, F.split("text", " ", 5)))
        .select(
            *RUN_KEY,
            "line_no",
            "line_count",
            F.when(fields.isNotNull(), log_text.parse_header_time("text")).alias(
                "logged_at"
            ),
            fields[2].alias("level"),
            F.substring_index(fields[3], ":", 1).alias("logger"),
            F.coalesce(fields[4], "text").alias("message"),
        )
    )


def search_logs(logs: DataFrame, phrase: str, context: int = 2) -> DataFrame:
    """Return each line containing ``phrase``, ignoring ASCII case, with ``context`` lines before and after it."""
    pattern = "(?i)" + "".join(rf"\x{{{ord(character):x}}}" for character in phrase)

    def find_matches(lines: Column) -> Column:
        def build_match(line_no: Column) -> Column:
            context_start = F.greatest(line_no - context, F.lit(1))
            return F.struct(
                line_no.alias("line_no"),
                F.element_at(lines, line_no).alias("line"),
                F.slice(lines, context_start, line_no - context_start).alias(
                    "lines_before"
                ),
                F.slice(lines, line_no + 1, context).alias("lines_after"),
            )

        return F.transform(
            positions_where(lines, lambda line: line.rlike(pattern)), build_match
        )

    matching_logs = logs.filter(F.col("content").rlike(pattern))
    return matching_logs.select(
        *RUN_KEY, "log_type", F.inline(bind_once(split_lines("content"), find_matches))
    )


def root_causes(outcomes: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the last (innermost) exception in the stderr of each failed run.

    ``evidence`` is ``found``, ``no_exception`` or ``no_log``.
    """
    exceptions = _filter_by_log_type(logs, "stderr").select(
        *RUN_KEY, log_text.extract_exceptions("content").alias("found")
    )
    causes = exceptions.select(
        *RUN_KEY,
        F.try_element_at("found", F.lit(-1)).alias("cause"),
        F.size("found").alias("count"),
    )
    exception_count = F.col("count")
    evidence = (
        F.when(exception_count.isNull(), "no_log")
        .when(exception_count == 0, "no_exception")
        .otherwise("found")
    )
    return (
        outcomes.filter(F.col("status") == FAILED)
        .join(causes, RUN_KEY, "left")
        .withColumns(
            {
                "exception_lines": F.zeroifnull(exception_count).cast("long"),
                "evidence": evidence,
            }
        )
        .select(*RUN_KEY, "cause.*", "exception_lines", "evidence")
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Group exceptions by class and message pattern, with counts and first-seen and last-seen timestamps."""
    return (
        _filter_by_log_type(logs, "stderr")
        .select(
            *RUN_KEY, "modified_at", F.inline(log_text.extract_exceptions("content"))
        )
        .groupBy(
            "exception_class",
            log_text.normalize_message("message").alias("pattern"),
            "application_id",
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("job_run_id").alias("runs"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .groupBy("exception_class", "pattern")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("runs").alias("runs"),
            F.count("*").alias("applications"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def frequent_messages(logs: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the message patterns (numbers masked) whose fraction of all header lines is at least ``min_support``.

    Partial aggregation combines high-volume messages within each task, so exact counts cost about as much as a sketch.
    """
    counts = (
        _filter_by_log_type(logs, "stderr")
        .select(F.explode(log_text.extract_header_messages("content")).alias("message"))
        .groupBy(log_text.mask_numbers("message").alias("pattern"))
        .agg(F.count("*").alias("estimated_count"))
    )
    return counts.filter(
        F.col("estimated_count") / counts.agg(F.sum("estimated_count")).scalar()
        >= min_support
    )


def stage_metrics(logs: DataFrame) -> DataFrame:
    """Aggregate stages, retries, tasks, duration and spill per run, using the latest report for each stage."""

    def summarize_reports(reports: Column) -> Column:
        def is_same_stage(report: Column, other_index: Column) -> Column:
            return report["stage"].eqNullSafe(F.get(reports, other_index)["stage"])

        def aggregate_metrics(latest: Column) -> Column:
            def sum_field(field: str) -> Column:
                return F.aggregate(
                    latest[field], F.lit(0).cast("long"), lambda acc, x: acc + x
                ).alias(field)

            superseded = F.filter(
                reports, lambda report, i: is_same_stage(report, i + 1)
            )
            slowest_pos = F.array_position(
                latest["millis"], F.array_max(latest["millis"])
            )
            return F.struct(
                F.size(latest).cast("long").alias("stages"),
                F.size(F.array_distinct(superseded["stage"]))
                .cast("long")
                .alias("retried_stages"),
                *map(sum_field, ("tasks", "millis", "spilled_bytes")),
                F.element_at(latest["stage"], slowest_pos.cast("int")).alias(
                    "slowest_stage"
                ),
            )

        latest_reports = F.filter(
            reports, lambda report, i: ~is_same_stage(report, i + 1)
        )
        return F.when(
            F.size(reports) > 0, F.array(bind_once(latest_reports, aggregate_metrics))
        )

    sorted_reports = F.sort_array(log_text.extract_stage_reports("content"))
    return _filter_by_log_type(logs, "stderr").select(
        *RUN_KEY, F.inline(bind_once(sorted_reports, summarize_reports))
    )


def parse_stdout_table(logs: DataFrame) -> DataFrame:
    """Parse the first result table in each run's stdout into one row per cell.

    Column boundaries come from the ``+`` positions in the border, so cell values may contain ``|``.
    Lines that differ in length from the border are skipped.
    """
    border = F.col("border")

    def extract_table(lines: Column) -> Column:
        def extract_data_lines(remaining_lines: Column) -> Column:
            body_lines = F.slice(
                remaining_lines,
                1,
                F.array_position(remaining_lines, border).cast("int") - 1,
            )
            return F.filter(body_lines, lambda line: F.length(line) == F.length(border))

        def parse_table_at(top_border_pos: Column) -> Column:
            header = F.get(lines, top_border_pos)
            remaining_lines = F.array_append(
                F.slice(lines, top_border_pos + 3, F.size(lines)), border
            )
            is_valid = (F.length(header) == F.length(border)) & (
                F.get(lines, top_border_pos + 1) == border
            )
            return F.when(
                is_valid,
                F.array(
                    F.struct(
                        header.alias("header"),
                        bind_once(remaining_lines, extract_data_lines).alias("data"),
                    )
                ),
            )

        return bind_once(F.array_position(lines, border).cast("int"), parse_table_at)

    def parse_columns(boundaries: Column) -> Column:
        def build_column_spec(boundary: Column, index: Column) -> Column:
            start = boundary + 1
            width = F.get(boundaries, index + 1) - boundary - 1
            name = F.ltrim(F.substr("header", start, width)).alias("column_name")
            return F.struct(
                (index + 1).alias("column_no"),
                name,
                start.alias("start"),
                width.alias("width"),
            )

        return F.transform(
            F.slice(boundaries, 1, F.size(boundaries) - 1), build_column_spec
        )

    cell = F.ltrim(F.substr("line", "start", "width"))
    return (
        _filter_by_log_type(logs, "stdout")
        .withColumn("border", F.regexp_extract("content", _TABLE_BORDER_PATTERN, 0))
        .filter(border != "")
        .select(
            *RUN_KEY,
            "border",
            F.inline(bind_once(F.split("content", "\n"), extract_table)),
        )
        .withColumn(
            "columns",
            bind_once(
                positions_where(F.split(border, ""), lambda char: char == "+"),
                parse_columns,
            ),
        )
        .select(*RUN_KEY, "columns", F.posexplode("data").alias("place", "line"))
        .select(
            *RUN_KEY,
            (F.col("place") + 1).alias("row_no"),
            "line",
            F.inline_outer("columns"),
        )
        .select(
            *RUN_KEY,
            "row_no",
            "column_no",
            "column_name",
            F.nullif(cell, F.lit("NULL")).alias("value"),
        )
    )


def _filter_by_log_type(logs: DataFrame, log_type: str) -> DataFrame:
    return logs.filter((F.col("log_type") == log_type) & (F.col("content") != ""))
