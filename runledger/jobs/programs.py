"""Run user-supplied PySpark code, either a DataFrame function or a script file."""

import pkgutil
import runpy
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from runledger.sources.catalog import table_scan
from runledger.sources.files import read_text

Program = Callable[..., DataFrame]


def run_dataframe_job(
    spark: SparkSession, job: Program, table_names: Sequence[str], /, **params: object
) -> DataFrame:
    """Call ``job`` with the named catalog tables as positional arguments and ``params`` as keyword arguments."""
    return job(*[table_scan(spark, name) for name in table_names], **params)


def load_program(name: str) -> Program:
    """Load a program specified as ``package.module:function`` or ``path/to/file.py:function``."""
    source, _, function_name = name.rpartition(":")
    return (
        runpy.run_path(source)[function_name]
        if source.endswith(".py")
        else pkgutil.resolve_name(name)
    )


def run_script_file(
    spark: SparkSession, path: str, arguments: Sequence[str] = ()
) -> None:
    """Run a PySpark script as ``__main__``, reading it from any storage that Spark can access.

    The script's ``getOrCreate`` returns the active session, and ``stop`` is a no-op so the caller can keep using it.
    """
    code = compile(read_text(spark, path).encode(), path, "exec")
    with (
        _patch_attribute(sys, "argv", [path, *arguments]),
        _patch_attribute(SparkSession, "stop", lambda session: None),
        _patch_attribute(SparkContext, "stop", lambda context: None),
    ):
        try:
            exec(code, {"__name__": "__main__", "__file__": path})
        except SystemExit as exc:
            if exc.code:
                raise RuntimeError(f"{path} exited with {exc.code!r}") from exc


@contextmanager
def _patch_attribute(owner: object, name: str, value: object) -> Iterator[None]:
    original = getattr(owner, name)
    setattr(owner, name, value)
    try:
        yield
    finally:
        setattr(owner, name, original)
