"""Skew-resistant window functions for sequences that may be too large for one task.

A standard window sorts all rows of a key in one task, which fails when one job or run holds a third
of the data. Here each sequence is split into consecutive chunks, such as minutes, that are sorted
independently. Only a few boundary rows per chunk are shuffled into a shared partition for their key.
The results are identical to those of a standard window, and the input is read once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike
from runledger.functions.states import RUN_KEY
from runledger.functions.times import MINUTE, floor_time

AggregateSpec = tuple[Callable[[ColumnLike], Column], ColumnLike]

PRECEDING = (Window.unboundedPreceding, -1)

_POLLS_PER_CHUNK = 2**16
_CHUNK = "_chunk"
_CHUNK_COLUMNS = ("_chunk_hash", _CHUNK)
_SUBPARTITION_COLUMNS = ("_lane_hash", "_lane")


@dataclass(frozen=True)
class Sequences:
    """A chunked window specification, partitioned by ``keys`` and sorted by ``order``.

    ``chunk`` must be non-decreasing in sort order. The ordering must break all ties between distinct rows,
    so that a retried task selects the same boundary rows.
    """

    keys: Sequence[str]
    order: Sequence[ColumnLike]
    chunk: Column

    @classmethod
    def over_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        *tie_breakers: ColumnLike,
        width: timedelta = MINUTE
    ) -> "Sequences":
        """Create time-ordered sequences. Chunks are short because scheduled work peaks in a few hours of the day."""
        return cls(keys, [time_col, *tie_breakers], floor_time(time_col, width))

    @classmethod
    def of_jobs(cls, width: timedelta = MINUTE) -> "Sequences":
        """Create sequences of runs per job, ordered by submission time."""
        return cls.over_time(["job_name"], "submitted_at", *RUN_KEY, width=width)

    @classmethod
    def of_polls(cls) -> "Sequences":
        """Create sequences of polls per run, ordered by ``poll_seq``."""
        return cls(
            RUN_KEY, ["poll_seq"], F.col("poll_seq").bitwiseAND(-_POLLS_PER_CHUNK)
        )

    @property
    def inside(self) -> WindowSpec:
        """The ordered window within a chunk. Needs no additional shuffle on the output of :meth:`carry`."""
        return Window.partitionBy(*_CHUNK_COLUMNS, *self.keys).orderBy(*self.order)

    @property
    def whole_chunk(self) -> WindowSpec:
        """:attr:`inside` with a frame that spans the entire chunk."""
        return self.inside.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def look_back(
        self,
        df: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add the window columns from ``build_columns``, which may depend on at most ``max_lag`` preceding rows."""
        flagged_df = self._chunked(df).withColumns(
            {
                **build_columns(self.inside),
                "_head": F.row_number().over(self.inside) <= max_lag,
                "_tail": F.lead(F.lit(True), max_lag).over(self.inside).isNull(),
            }
        )
        # The max_lag rows preceding a head row are all head or tail rows, so boundary rows are sufficient.
        boundary_exprs = build_columns(self._lanes.orderBy(*self.order))
        corrected_exprs = {
            name: F.when(F.col("_head"), expr).otherwise(F.col(name))
            for name, expr in boundary_exprs.items()
        }
        routed_df = self._route_edges(flagged_df, F.col("_head") | F.col("_tail"))
        return routed_df.withColumns(corrected_exprs).drop(
            "_head", "_tail", *_CHUNK_COLUMNS, *_SUBPARTITION_COLUMNS
        )

    def carry(
        self,
        df: DataFrame,
        earlier: Mapping[str, AggregateSpec],
        later: Mapping[str, AggregateSpec] | None = None,
    ) -> DataFrame:
        """Add aggregates over all ``earlier`` and all ``later`` chunks of the sequence; null if there are none.

        Each spec is ``(F.sum, value)``, ``(F.min, value)`` or ``(F.max, value)``. Combine the result with the
        same aggregate over :attr:`inside` to get a running aggregate over the whole sequence.
        """
        agg_specs = {**earlier, **(later or {})}

        def build_cross_chunk_columns(asc_window: WindowSpec) -> dict[str, Column]:
            desc_window = asc_window.orderBy(F.desc(_CHUNK))
            return {
                name: agg_func(name).over(
                    (asc_window if name in earlier else desc_window).rowsBetween(
                        *PRECEDING
                    )
                )
                for name, (agg_func, _) in agg_specs.items()
            }

        chunk_aggs = {
            name: agg_func(value).over(self.whole_chunk)
            for name, (agg_func, value) in agg_specs.items()
        }
        aggregated_df = self._chunked(df).withColumns(
            {"_place": F.row_number().over(self.inside), **chunk_aggs}
        )
        return self._relay(
            aggregated_df, F.col("_place") == 1, build_cross_chunk_columns
        ).drop("_place")

    def running_sums(self, df: DataFrame, **values: ColumnLike) -> DataFrame:
        """Add the cumulative sum of each value, including the current row."""
        offsets_df = self.carry(
            df, {name: (F.sum, value) for name, value in values.items()}
        )
        sums = {
            name: F.zeroifnull(name) + F.sum(value).over(self.inside)
            for name, value in values.items()
        }
        return offsets_df.withColumns(sums).drop(*_CHUNK_COLUMNS)

    def spans(
        self,
        df: DataFrame,
        value: str,
        at: str,
        weight: Column | int = 1,
        until: Column | bool = False,
    ) -> DataFrame:
        """Collapse consecutive rows with the same non-null ``value`` into one row per span (gaps and islands).

        Returns the keys, a 1-based ``span_no``, the value, the span's row count as ``rows``, ``entered_at``
        (``at`` of its first row) and ``left_at`` (the next span's ``entered_at``). Each row counts as
        ``weight`` rows, which must be at least 1. A sequence ends with the first row that satisfies ``until``.
        """
        partial_spans_df = self._pieces(df, value, at, F.lit(weight), F.lit(until))

        def build_cross_chunk_columns(asc_window: WindowSpec) -> dict[str, Column]:
            continues_span = (
                F.lag("_last_value").over(asc_window).eqNullSafe(F.col(value))
            )
            return {
                "_offset": F.sum(F.col("_pieces") - continues_span.cast("int")).over(
                    asc_window
                )
                - F.col("_pieces"),
                "_next_at": F.lead(at).over(asc_window),
                "_too_late": F.max("_ends")
                .over(asc_window.rowsBetween(*PRECEDING))
                .eqNullSafe(True),
            }

        left_at = F.coalesce("_left_at", F.when(~F.col("_ends"), F.col("_next_at")))
        return (
            self._relay(
                partial_spans_df, F.col("_piece_no") == 1, build_cross_chunk_columns
            )
            .filter(~F.col("_too_late"))
            .groupBy(
                *self.keys,
                (F.col("_offset") + F.col("_piece_no")).alias("span_no"),
                value
            )
            .agg(
                F.sum("_rows").alias("rows"),
                F.min_by(at, _CHUNK).alias("entered_at"),
                F.max_by(left_at, _CHUNK).alias("left_at"),
            )
        )

    def _pieces(
        self, df: DataFrame, value: str, at: str, weight: Column, until: Column
    ) -> DataFrame:
        """Compute partial spans within each chunk, with the metadata needed to merge them across chunks."""
        chunk_window = self.inside
        full_chunk_window = self.whole_chunk
        flagged_df = self._chunked(df).withColumns(
            {
                "_before": F.zeroifnull(
                    F.sum(weight).over(chunk_window.rowsBetween(*PRECEDING))
                ),
                "_opens": ~F.lag(value).over(chunk_window).eqNullSafe(F.col(value)),
                "_size": F.sum(weight).over(full_chunk_window),
            }
        )
        stop_position = F.min(F.when(until, F.col("_before") + weight)).over(
            full_chunk_window
        )
        effective_size = F.coalesce("_stop", "_size")
        span_bounds_df = flagged_df.filter(F.col("_opens") | until).withColumn(
            "_stop", stop_position
        )
        return span_bounds_df.filter(
            F.col("_opens") & (F.col("_before") < effective_size)
        ).withColumns(
            {
                "_piece_no": F.row_number().over(chunk_window),
                "_rows": F.coalesce(
                    F.lead("_before").over(chunk_window), effective_size
                )
                - F.col("_before"),
                "_left_at": F.lead(at).over(chunk_window),
                "_pieces": F.count("*").over(full_chunk_window),
                "_last_value": F.last(value).over(full_chunk_window),
                "_ends": F.col("_stop").isNotNull(),
            }
        )

    def _relay(
        self,
        df: DataFrame,
        is_representative: Column,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Evaluate ``build_columns`` over one representative row per chunk and propagate the results to its chunk."""
        cross_chunk_exprs = {
            name: F.when(is_representative, expr)
            for name, expr in build_columns(self._lanes.orderBy(_CHUNK)).items()
        }
        routed_df = self._route_edges(df, is_representative).withColumns(
            cross_chunk_exprs
        )
        return routed_df.withColumns(
            {name: F.max(name).over(self.whole_chunk) for name in cross_chunk_exprs}
        ).drop(*_SUBPARTITION_COLUMNS)

    def _chunked(self, df: DataFrame) -> DataFrame:
        return self._assign(df, _CHUNK_COLUMNS, self.chunk)

    def _route_edges(self, df: DataFrame, is_boundary: Column) -> DataFrame:
        """Assign each key's boundary rows to one shared subpartition; other rows stay partitioned by chunk."""
        return self._assign(
            df, _SUBPARTITION_COLUMNS, F.when(~is_boundary, F.col(_CHUNK))
        )

    def _assign(
        self, df: DataFrame, columns: tuple[str, str], partition_expr: Column
    ) -> DataFrame:
        # Sorting by a hash first is much faster than by keys that share long prefixes.
        hash_col, partition_col = columns
        return df.withColumn(partition_col, partition_expr).withColumn(
            hash_col, F.xxhash64(*self.keys, partition_col)
        )

    @property
    def _lanes(self) -> WindowSpec:
        return Window.partitionBy(*_SUBPARTITION_COLUMNS, *self.keys)
