"""Tests for properties file parsing and reference resolution."""

import re
from collections import defaultdict

from runledger.operators.properties import resolve_property_references
from runledger.plans import configuration
from runledger.sources.parameters import read_parameters
from tests.compare import assert_rows, query
from tests.rows import make_df


def resolve_iteratively(properties):
    """Resolve references to a fixed point and return ``(key, value, depth)``, or ``(key, None, None)`` if unresolved."""
    resolved = {}
    while True:
        previous_count = len(resolved)
        for key, value in properties.items():
            parts = re.split(r"\$\{([\w.-]+)\}", value, flags=re.ASCII)
            if key not in resolved and all(name in resolved for name in parts[1::2]):
                depth = max((resolved[name][1] + 1 for name in parts[1::2]), default=0)
                parts[1::2] = [resolved[name][0] for name in parts[1::2]]
                resolved[key] = ("".join(parts), depth)
        if len(resolved) == previous_count:
            return [(key, *resolved.get(key, (None, None))) for key in properties]


def test_resolved_references_match_iterative_resolver(spark, data_dir):
    properties_by_version = defaultdict(dict)
    for uri, modified_at, key, value, _ in query(
        data_dir, "FROM {{parse_property_files}} ORDER BY line_no"
    ):
        properties_by_version[uri, modified_at][key] = value
    expected = [
        (*version, *entry)
        for version, properties in properties_by_version.items()
        for entry in resolve_iteratively(properties)
    ]
    assert_rows(configuration.resolve_property_references(spark, data_dir), expected)


def test_resolved_values_are_not_rescanned_and_cycles_return_null(spark):
    content = "a=${sign}{b}\nsign=$\nb=x\nloop=${back}\nback=${loop}\ninto=${b}${loop}\nlost=${gone}"
    resolved_df = resolve_property_references(
        make_df(spark, "property_files", {"uri": "f", "content": content})
    )
    unresolved_rows = [(key, None, None) for key in ("loop", "back", "into", "lost")]
    assert_rows(
        resolved_df.drop("uri", "modified_at"),
        [("a", "${b}", 1), ("sign", "$", 0), ("b", "x", 0), *unresolved_rows],
    )


def test_reads_job_parameters_from_file(spark, tmp_path):
    (tmp_path / "job.properties").write_text(
        "# note\r\na = 1\r\nb: x=y # kept\r\na=é\r\nflag", encoding="utf-8"
    )
    assert read_parameters(spark, str(tmp_path / "job.properties")) == {
        "a": "é",
        "b": "x=y # kept",
        "flag": "",
    }
