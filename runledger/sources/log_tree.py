"""Read log files directly from storage as rows of ``uri``, ``modified_at`` and ``body``.

Spark's ``binaryFile`` source holds the whole listing on the driver and skips empty or unreadable
files. A log tree has two files per run and the corrupt ones matter, so this module lists it
breadth-first and fetches the files on the executors. Locations are absolute paths or URIs of a
file system that PyArrow supports; Hadoop-style ``s3a:`` and ``file:/`` URIs are also accepted.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.bulky import expand_column
from runledger.functions.uris import DRIVER_LOG_PATTERN
from runledger.workspace import materialize

_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = "uri string, modified_at timestamp_ntz, is_folder boolean"
_ARROW_LISTING_SCHEMA = pa.schema(
    {"uri": pa.string(), "modified_at": pa.timestamp("us"), "is_folder": pa.bool_()}
)


def read_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read all driver logs under ``root`` with the ``log_objects`` schema. A missing root returns no rows."""
    return fetch_bodies(list_log_tree(spark, root))


def list_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the driver logs under ``root`` without reading their contents."""
    folders = spark.range(1).select(F.lit(root.rstrip("/")).alias("uri"))
    levels = []
    while not folders.isEmpty():
        levels.append(
            materialize(
                _repartition_for_io(folders).mapInArrow(
                    _list_children, _LISTING_SCHEMA
                ),
                "log-listing",
            )
        )
        folders = levels[-1].filter("is_folder").select("uri")
    logs = reduce(DataFrame.unionByName, levels).filter(
        ~F.col("is_folder") & F.col("uri").rlike(DRIVER_LOG_PATTERN)
    )
    return logs.drop("is_folder")


def fetch_bodies(rows: DataFrame) -> DataFrame:
    """Add a ``body`` column with the contents of the file at ``uri``, or null if it is missing or unreadable."""
    return fetch_files(rows, body=F.col("uri"))


def fetch_files(rows: DataFrame, **locations: Column) -> DataFrame:
    """Add one binary column per keyword argument with the file contents at that location, or null if unreadable."""
    fs_cache = FileSystemCache()

    def read_bytes(uri: str | None) -> bytes | None:
        try:
            file_system, path = fs_cache.locate(uri or "")
            with file_system.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except (OSError, ValueError):
            return None

    rows = _repartition_for_io(rows)
    for name, location in locations.items():
        rows = expand_column(
            rows.withColumn(name, location), name, read_bytes, name, "binary"
        )
    return rows


class FileSystemCache(dict):
    """Caches one connection per bucket or host, opened lazily when a task first needs it."""

    def __missing__(self, root_uri: str) -> tuple[fs.FileSystem, str]:
        return self.setdefault(root_uri, fs.FileSystem.from_uri(root_uri))

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and path. The path is not URL-decoded."""
        uri = re.sub(r"\As3[an]:", "s3:", re.sub(r"\Afile:/(?!/)", "/", uri))
        scheme, separator, remainder = (
            uri.partition("://") if "://" in uri else ("", "", uri)
        )
        authority, _, key = remainder.partition("/")
        file_system, root_path = self[f"{scheme}{separator}{authority}/"]
        return file_system, f"{root_path.rstrip('/')}/{key}"


def _list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()

    def list_folder(uri: str) -> Iterator[dict]:
        file_system, path = fs_cache.locate(uri)
        for entry in file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            is_folder = entry.type == fs.FileType.Directory
            yield {
                "uri": f"{uri}/{entry.base_name}",
                "modified_at": entry.mtime,
                "is_folder": is_folder,
            }

    entries = (
        entry
        for batch in batches
        for uri in batch["uri"].to_pylist()
        for entry in list_folder(uri)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ARROW_LISTING_SCHEMA)


def _repartition_for_io(rows: DataFrame) -> DataFrame:
    """Repartition evenly to parallelize I/O: the rows are small, but each needs a storage request."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
