"""Column expressions for parsing driver log lines.

The ``d`` regex flag makes line feed the only line terminator, so carriage returns are treated as ordinary text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike
from runledger.functions.text import find_all

# Header line format: "yy/MM/dd HH:mm:ss LEVEL Logger: text".
TIMESTAMP_PATTERN = r"\d\d/\d\d/\d\d \d\d:\d\d:\d\d"
LEVEL_LOGGER_PATTERN = r"(?:DEBUG|INFO|WARN|ERROR) [\w$.]++: "
HEADER_PATTERN = rf"\A{TIMESTAMP_PATTERN} {LEVEL_LOGGER_PATTERN}"

_EXCEPTION_LINE = r"(?dm)^(?:Caused by: )?([\w$.]++(?<=Exception|Error)(?:: .*+)?)$"
_STAGE_REPORT = r"(?dm)StageClock: stage (\d{1,12} done: tasks=\d{1,12} millis=\d{1,12} spilled_bytes=\d{1,12})$"


def extract_header_messages(content: ColumnLike) -> Column:
    """Extract every header line from a log, without the leading timestamp."""
    return find_all(
        content, rf"(?dm)^{TIMESTAMP_PATTERN} ({LEVEL_LOGGER_PATTERN}.*+)", 1
    )


def parse_header_time(line: ColumnLike) -> Column:
    """Parse a header line's timestamp, assuming a year from 2000 to 2099. Return null if it is invalid."""
    timestamp_text = F.substring(line, 1, len("yy/MM/dd HH:mm:ss"))
    return F.concat(
        F.lit("20"), F.replace(timestamp_text, F.lit("/"), F.lit("-"))
    ).try_cast("timestamp_ntz")


def extract_exceptions(content: ColumnLike) -> Column:
    """Extract ``(exception_class, message)`` from each unindented exception line. The message may be null."""
    pairs = F.transform(
        find_all(content, _EXCEPTION_LINE, 1), lambda line: F.split(line, ": ", 2)
    )
    return F.transform(
        pairs,
        lambda pair: F.struct(
            pair[0].alias("exception_class"), F.get(pair, 1).alias("message")
        ),
    )


def extract_stage_reports(content: ColumnLike) -> Column:
    """Extract ``(stage, place, tasks, millis, spilled_bytes)`` for each stage report, in log order."""
    reports = F.transform(
        find_all(content, _STAGE_REPORT, 1),
        lambda text: F.split(text, r"\D+").cast("array<long>"),
    )
    return F.transform(
        reports,
        lambda fields, index: F.struct(
            fields[0].alias("stage"),
            index.alias("place"),
            fields[1].alias("tasks"),
            fields[2].alias("millis"),
            fields[3].alias("spilled_bytes"),
        ),
    )


def mask_numbers(text: ColumnLike) -> Column:
    """Replace each sequence of digits with ``#``."""
    return F.regexp_replace(text, r"\d+", "#")


def normalize_message(message: ColumnLike) -> Column:
    """Normalize an exception message by replacing single-quoted text with ``?`` and numbers with ``#``."""
    return mask_numbers(
        F.regexp_replace(F.coalesce(message, F.lit("")), "'[^']*+'", "?")
    )
