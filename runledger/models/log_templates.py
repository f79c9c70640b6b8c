"""Mine message templates from log lines.

Replacing every number with 0 reduces the lines to far fewer distinct normalized messages (``outline``),
which are the only input to template mining. Obvious variables, meaning tokens that are quoted or contain
a digit, are masked with wildcards first. Messages are then grouped by prefix and punctuation (``family``),
and any token position with high cardinality within a group also becomes a wildcard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import bind_once, positions_where
from runledger.functions.log_text import TIMESTAMP_PATTERN
from runledger.functions.text import find_all, split_lines
from runledger.operators.joins import lookup_join
from runledger.operators.log_files import LOG_KEY
from runledger.workspace import materialize

WILDCARD = "<*>"

_DELIMITERS = r" \t\r=,;:()\[\]{}|"
_TOKEN_CHAR = rf"[^{_DELIMITERS}]"
_TOKEN_PATTERN = rf"(?:'[^']*+'|{_TOKEN_CHAR}){_TOKEN_CHAR}*+"
_VARIABLE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR})(?:'[^']*+'|[^{_DELIMITERS}\d]*+\d){_TOKEN_CHAR}*+"
)
_PADDING_PATTERN = r"(?<=[|\s])\s++"
# Matches prefixes like "INFO Planner: reading" or "Caused by: java.io.IOException", falling back to the first token.
_PREFIX_PATTERN = (
    rf"\A\s*+(?:(?:{_TOKEN_CHAR}++ )?{_TOKEN_CHAR}++: )?\p{{L}}{_TOKEN_CHAR}*+"
)


def learn_templates(logs: DataFrame, min_distinct_tokens: int = 4) -> DataFrame:
    """Return one row per ``outline`` with its ``template_id``, ``template`` and wildcard positions (``slots``).

    A position becomes a wildcard if it has at least ``min_distinct_tokens`` distinct tokens within its ``family``.
    """
    normalized = materialize(
        _extract_log_lines(logs).select("outline").distinct(), "line-outlines"
    )
    masked = normalized.withColumn(
        "shape",
        F.regexp_replace(
            F.regexp_replace("outline", _VARIABLE_PATTERN, WILDCARD),
            _PADDING_PATTERN,
            "",
        ),
    )
    punctuation = F.regexp_replace(
        F.regexp_replace("shape", _TOKEN_PATTERN, "w"), r"\s", ""
    )
    masked = masked.withColumns(
        {
            "family": F.xxhash64(
                F.regexp_extract("shape", _PREFIX_PATTERN, 0), punctuation
            ),
            "words": find_all("shape", _TOKEN_PATTERN),
        }
    )
    variable_positions = (
        masked.select("family", F.posexplode_outer("words").alias("place", "word"))
        .groupBy("family", "place")
        .agg(F.count_distinct("word").alias("variants"))
        .filter(F.col("variants") >= min_distinct_tokens)
        .groupBy("family")
        .agg(F.collect_list("place").alias("places"))
    )
    template_tokens = F.transform(
        "words",
        lambda token, pos: F.when(F.array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    separators = F.split("shape", _TOKEN_PATTERN)
    template = F.array_join(
        F.zip_with(separators, "words", lambda sep, token: F.concat_ws("", sep, token)),
        "",
    )
    return (
        lookup_join(masked, variable_positions, ["family"])
        .withColumn("words", template_tokens)
        .withColumn("template", template)
        .select(
            "outline",
            F.xxhash64("template").alias("template_id"),
            "template",
            positions_where("words", lambda token: token == WILDCARD).alias("slots"),
        )
    )


def assign_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Match each log line to its template and extract the ``parameters`` at the wildcard positions.

    ``template_id``, ``template`` and ``parameters`` are null if the line's ``outline`` is not in ``templates``.
    """

    def extract_parameters(tokens: Column) -> Column:
        return F.transform("slots", lambda pos: F.get(tokens, pos - 1))

    return lookup_join(_extract_log_lines(logs), templates, ["outline"]).select(
        *LOG_KEY,
        "line_no",
        "template_id",
        "template",
        bind_once(find_all("message", _TOKEN_PATTERN), extract_parameters).alias(
            "parameters"
        ),
    )


def _extract_log_lines(logs: DataFrame) -> DataFrame:
    lines = logs.select(
        *LOG_KEY, F.posexplode(split_lines("content")).alias("place", "line")
    )
    without_timestamp = F.substr("line", F.lit(len("yy/MM/dd HH:mm:ss ") + 1))
    message = F.when(
        F.col("line").rlike(rf"\A{TIMESTAMP_PATTERN} "), without_timestamp
    ).otherwise(F.col("line"))
    messages = lines.select(
        *LOG_KEY, (F.col("place") + 1).alias("line_no"), message.alias("message")
    )
    return messages.withColumn("outline", F.regexp_replace("message", r"\d++", "0"))
