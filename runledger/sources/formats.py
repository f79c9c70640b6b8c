"""Lossless export to, and import from, Parquet, ORC, CSV and JSON."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.sources.files import resolve_save_mode

FORMATS = ["parquet", "orc", "csv", "json"]

_MICROSECOND_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _MICROSECOND_TIMES,
    # Null is written as an empty field and the empty string as "". Quotes are escaped with a backslash
    # because Spark's CSV parser drops NUL characters when quotes are escaped by doubling.
    "csv": {
        **_MICROSECOND_TIMES,
        "header": True,
        "escape": "\\",
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def write_format(
    df: DataFrame, folder: str, file_format: str, replace: bool = False
) -> None:
    """Write ``df`` to a new or empty ``folder`` in one of :data:`FORMATS`. See :func:`resolve_save_mode` for ``replace``."""
    df.write.options(**_get_format_options(file_format)).save(
        folder, file_format, resolve_save_mode(df.sparkSession, folder, replace)
    )


def read_format(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_format` with an explicit schema."""
    options = _get_format_options(file_format)
    if file_format == "csv":
        # The reader also parses "" as null unless nullValue is a sentinel that never occurs in the data.
        options["nullValue"] = uuid.uuid4().hex
    return spark.read.options(**options).load(folder, format=file_format, schema=schema)


def _get_format_options(file_format: str) -> dict:
    if file_format not in _OPTIONS:
        raise ValueError(f"Unknown format {file_format!r}; choose from {FORMATS}")
    return dict(_OPTIONS[file_format])
