"""Tests that chunked window operations match standard window functions for any chunk size."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runledger.operators.polls import interval_dispersion
from runledger.operators.sequences import Sequences
from runledger.operators.spread import median_absolute_deviation
from tests.compare import assert_rows
from tests.rows import make_df, make_poll


def reference_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def items():
    rng = random.Random(3)
    sizes = {"long": 150, "short": 4, "single": 1, None: 30}
    positions = {
        key: sorted(rng.sample(range(-100, 200), size)) for key, size in sizes.items()
    }
    return [
        (key, position, rng.choice([1, 1, 1, 1, 2, -3]))
        for key in positions
        for position in positions[key]
    ]


@pytest.fixture(scope="module")
def rows(spark, items):
    return spark.createDataFrame(items, "key string, place int, value int").cache()


@pytest.fixture(params=[1, 25, 1000])
def sequences(spark, request):
    chunk_size = request.param
    return Sequences(["key"], ["place"], F.floor((F.col("place") + 100) / chunk_size))


def test_look_back_matches_reference_window(rows, sequences):
    def build_columns(window):
        return {
            "third": F.lag("place", 3).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-3, 0)),
        }

    assert_rows(
        sequences.look_back(rows, 3, build_columns),
        rows.withColumns(build_columns(reference_window())).collect(),
    )


def test_running_sums_match_reference_window(rows, sequences):
    expected = rows.withColumn(
        "total", F.sum("value").over(reference_window())
    ).collect()
    assert_rows(sequences.running_sums(rows, total="value"), expected)


def test_spans_end_at_first_row_matching_stop_condition(rows, items, sequences):
    expected = []
    for key, sequence in groupby(items, lambda item: item[0]):
        sequence = list(sequence)
        stop = next(
            (i + 1 for i, item in enumerate(sequence) if 140 < item[1] < 150), None
        )
        spans = [
            list(span) for _, span in groupby(sequence[:stop], lambda item: item[2])
        ]
        starts = [span[0][1] for span in spans] + [None]
        expected += [
            (key, i + 1, span[0][2], len(span), *starts[i : i + 2])
            for i, span in enumerate(spans)
        ]
    assert_rows(
        sequences.spans(rows, "value", "place", until=F.col("place").between(141, 149)),
        expected,
    )


def test_median_and_median_absolute_deviation_are_exact(spark):
    rng = random.Random(5)
    keys = [key for key in range(12) for _ in range(key + 1)]
    frequencies = [
        (key, rng.randint(-(9**key), 9**key), rng.randint(1, 3)) for key in keys
    ]
    expected = []
    for key, group in groupby(frequencies, lambda entry: entry[0]):
        values = [value for _, value, weight in group for _ in range(weight)]
        median = statistics.median(values)
        expected.append(
            (
                key,
                float(median),
                float(statistics.median(abs(value - median) for value in values)),
            )
        )
    frequencies_df = spark.createDataFrame(
        frequencies, "key int, value long, weight long"
    )
    assert (
        sorted(median_absolute_deviation(frequencies_df, ["key"]).collect()) == expected
    )


def test_interval_dispersion_accepts_custom_measure(spark):
    def compute_min_max(frequencies_df, keys):
        return frequencies_df.groupBy(keys).agg(
            F.min("value").alias("center"), F.max("value").alias("spread")
        )

    polls_df = make_df(
        spark,
        "run_polls",
        make_poll(0),
        make_poll(1),
        make_poll(1),
        make_poll(2, seconds=40),
        make_poll(4, seconds=999),
    )
    assert_rows(
        interval_dispersion(polls_df, compute_min_max), [("app", 2, 10.0, 30.0, 1)]
    )
