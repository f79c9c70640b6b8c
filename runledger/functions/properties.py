"""Parse properties files and resolve the ``${key}`` references between their entries."""

import graphlib
import re
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike, last_per_key
from runledger.functions.text import strip

_REFERENCE = re.compile(r"\$\{([A-Za-z0-9_.-]+)\}")
_RESOLVED_ENTRIES_TYPE = pa.list_(
    pa.struct({"key": pa.string(), "resolved_value": pa.string(), "depth": pa.int32()})
)


def parse_properties(content: ColumnLike) -> Column:
    """Parse a properties file into ``(key, value, line_no)`` structs, keeping the last entry for each key.

    Each line is split on its first ``=`` or ``:`` and both sides are trimmed. Comment lines (``#`` or
    ``!``) and lines without a key are skipped; backslashes and quotes are treated literally.
    """
    pairs = F.transform(F.split(content, "\n"), lambda line: F.split(line, "[=:]", 2))
    entries = F.transform(
        pairs,
        lambda pair, index: F.struct(
            strip(pair[0]).alias("key"),
            strip(F.coalesce(F.get(pair, 1), F.lit(""))).alias("value"),
            (index + 1).alias("line_no"),
        ),
    )
    return last_per_key(F.filter(entries, lambda entry: entry["key"].rlike(r"\A[^#!]")))


def resolve_properties(entries: Column) -> Column:
    """Resolve the references in one file's entries, returning ``(key, resolved_value, depth)`` for each.

    ``depth`` is the length of the value's longest reference chain. ``resolved_value`` and ``depth`` are
    null if the value depends on an undefined key or a circular reference.
    """
    resolve_udf = F.arrow_udf(
        _resolve_files, "array<struct<key:string,resolved_value:string,depth:int>>"
    )
    return resolve_udf(
        *[F.coalesce(entries[field], F.array()) for field in ("key", "value")]
    )


def _resolve_files(keys: pa.Array, values: pa.Array) -> pa.Array:
    files = zip(
        keys.to_numpy(zero_copy_only=False),
        values.to_numpy(zero_copy_only=False),
        strict=True,
    )
    return pa.array(
        [_resolve_references(dict(zip(*file, strict=True))) for file in files],
        _RESOLVED_ENTRIES_TYPE,
    )


def _resolve_references(values: dict[str, str]) -> list[tuple]:
    dependencies = {
        key: refs
        for key, value in values.items()
        if (refs := _REFERENCE.findall(value))
    }
    resolved = {key: value for key, value in values.items() if key not in dependencies}
    depth = dict.fromkeys(resolved, 0)
    sorter = graphlib.TopologicalSorter(
        {key: set(refs).difference(resolved) for key, refs in dependencies.items()}
    )
    # After a CycleError, the sorter still returns every key that does not depend on the cycle.
    with suppress(graphlib.CycleError):
        sorter.prepare()
    while ready := [key for key in sorter.get_ready() if key in values]:
        for key in ready:
            resolved[key] = _REFERENCE.sub(
                lambda match: resolved[match[1]], values[key]
            )
            depth[key] = 1 + max(depth[ref] for ref in dependencies[key])
        sorter.done(*ready)
    return [(key, resolved.get(key), depth.get(key)) for key in values]
