"""Parse submit parameters (``--conf``, ``--jars``, ``--files``) into a run's effective settings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike, column, last_per_key
from runledger.functions.text import ascii_lower, find_all, split_key_value

# Applied only when the caller provides no submit parameters.
DEFAULT_SETTINGS = {
    "spark.executor.cores": "4",
    "spark.executor.memory": "16g",
    "spark.driver.cores": "4",
    "spark.driver.memory": "16g",
}
# Applied last, overriding the caller's settings, so that every run uses the Glue Data Catalog as its metastore.
FORCED_SETTINGS = {
    "spark.hadoop.hive.metastore.client.factory.class": (
        "com.amazonaws.glue.catalog.metastore.AWSGlueDataCatalogHiveClientFactory"
    ),
}

_QUOTE = '"'
_GIB_PER_UNIT = {"k": 2.0**-20, "m": 2.0**-10, "g": 1.0, "t": 2.0**10}


def build_submit_parameters(spark_conf: ColumnLike = "spark_conf") -> Column:
    """The parameter string sent to the service: the caller's or the defaults, then the forced settings."""
    defaults = _format_settings(DEFAULT_SETTINGS, " --conf ").lstrip()
    return F.concat(
        F.coalesce(spark_conf, F.lit(defaults)),
        F.lit(_format_settings(FORCED_SETTINGS, " --conf ")),
    )


def parse_assignments(
    spark_conf: ColumnLike = "spark_conf",
    defaults: Mapping[str, str] = DEFAULT_SETTINGS,
    forced: Mapping[str, str] = FORCED_SETTINGS,
) -> Column:
    """Return a run's settings in the order they apply, as input for :func:`get_setting` and :func:`settings_map`.

    ``defaults`` apply only when ``spark_conf`` is null; any string, even ``''``, replaces all of them.
    ``forced`` is appended last. Double quotes only group tokens and never appear in a key or value, so
    they can safely be used as the delimiter: the result has the form ``"key=value"key=value``.
    """
    if any(
        _QUOTE in key + value for key, value in [*defaults.items(), *forced.items()]
    ):
        raise ValueError("A setting cannot contain a double quote")
    # Escape the caller's quotes as "q during tokenization, which marks the start of each token with "t.
    text = _replace(column(spark_conf), '"', '"q')
    text = _replace(
        F.regexp_replace(text, r'\s*+((?:[^\s"]++|"[^"]*+"?)++)\s*+', '"t$1'), '"q', ""
    )
    text = F.regexp_replace(
        text, r'"t(?:--(conf|jars|files)"t([^"]*+)|[^"]*+)', '"$1=$2'
    )
    for option in ("jars", "files"):
        text = _replace(text, f'"{option}=', f'"conf=spark.{option}=')
    parsed = _replace(text, '"conf=', _QUOTE)
    return F.concat(
        F.coalesce(parsed, F.lit(_format_settings(defaults, _QUOTE))),
        F.lit(_format_settings(forced, _QUOTE)),
    )


def get_setting(assignments: ColumnLike, key: str) -> Column:
    """Return the last value of ``key`` in the output of :func:`parse_assignments`, or null if it is not set."""
    key_prefix = f"{_QUOTE}{key}="
    value = F.substring_index(F.substring_index(assignments, key_prefix, -1), _QUOTE, 1)
    return F.when(column(assignments).contains(key_prefix), value)


def settings_map(assignments: ColumnLike) -> Column:
    """Map each key from :func:`parse_assignments` to its last value. Arguments without a key or ``=`` are ignored."""
    entries = find_all(assignments, r'"([^"=]++=[^"]*+)', 1)
    return F.map_from_entries(
        last_per_key(F.transform(entries, lambda entry: split_key_value(entry, "=")))
    )


def differing_keys(left: Column, right: Column) -> Column:
    """Return the keys that were added, removed or changed between two :func:`settings_map` results.

    Entries are compared as sets of strings, since looking up every key in a map takes quadratic time.
    """
    left_entries, right_entries = (
        F.map_values(
            F.transform_values(
                settings, lambda key, value: F.concat_ws("=", key, value)
            )
        )
        for settings in (left, right)
    )
    symmetric_diff = F.concat(
        F.array_except(left_entries, right_entries),
        F.array_except(right_entries, left_entries),
    )
    return F.array_distinct(
        F.transform(symmetric_diff, lambda entry: F.substring_index(entry, "=", 1))
    )


def parse_list_setting(value: Column) -> Column:
    """Return the distinct non-empty entries of a comma-separated setting in order, or ``[]`` for null."""
    return F.array_distinct(
        F.array_remove(F.split(F.coalesce(value, F.lit("")), ","), "")
    )


def parse_system_properties(java_options: Column) -> Column:
    """Parse ``-Dname=value`` options into ``(name, value)`` structs sorted by name, keeping each name's last value."""
    definitions = find_all(
        F.coalesce(java_options, F.lit("")), r"(?<!\S)-D([^\s=]\S*)", 1
    )
    pairs = last_per_key(
        F.transform(definitions, lambda text: split_key_value(text, "="))
    )
    return pairs.cast("array<struct<name:string,value:string>>")


def parse_core_count(value: ColumnLike) -> Column:
    """Parse a core count, or return null if the value is not an integer of one to six digits."""
    return F.when(column(value).rlike(r"\A\d{1,6}\z"), column(value).cast("int"))


def parse_memory_gib(value: ColumnLike) -> Column:
    """Convert a size such as ``16g`` or ``12288M`` to GiB, or return null if it is not an integer with a unit."""
    units = F.create_map(
        *[F.lit(part) for pair in _GIB_PER_UNIT.items() for part in pair]
    )
    size_gib = (
        F.left(value, F.length(value) - 1).cast("int")
        * units[ascii_lower(F.substring(value, -1, 1))]
    )
    return F.when(column(value).rlike(r"\A\d{1,9}[kmgtKMGT]\z"), size_gib)


def _format_settings(settings: Mapping[str, str], prefix: str) -> str:
    return "".join(f"{prefix}{key}={value}" for key, value in settings.items())


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
