"""Run key columns, run states, and aggregate expressions over a run's polls."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike, column

RUN_KEY = ["application_id", "job_run_id"]

# States reported by the service. A client stops polling at the first terminal state.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
RUNNING = "RUNNING"
CANCELLED = "CANCELLED"
CANCELLED_STATES = ["CANCELLING", CANCELLED]
TERMINAL_STATES = [SUCCESS, FAILED, *CANCELLED_STATES]
KNOWN_STATES = ["PENDING", "SCHEDULED", RUNNING, *TERMINAL_STATES]

_WORD_SHIFT = 6
_TOP_BIT = 63


def is_terminal(state: ColumnLike = "state") -> Column:
    """Return whether the state is terminal, using an exact match. A null state returns null."""
    return column(state).isin(TERMINAL_STATES)


def first_terminal_poll() -> list[Column]:
    """Return aggregates for ``status``, ``finished_at`` and ``terminal_seq`` of the lowest-numbered terminal poll."""
    terminal_seq = F.when(is_terminal(), F.col("poll_seq"))
    return [
        aggregate_known_state(F.min_by, terminal_seq).alias("status"),
        F.min_by("polled_at", terminal_seq).alias("finished_at"),
        F.min(terminal_seq).alias("terminal_seq"),
    ]


def aggregate_known_state(
    agg_func: Callable[[Column, ColumnLike], Column], order_by: ColumnLike
) -> Column:
    """Aggregate ``state`` with ``min_by`` or ``max_by``. Return null if the result is not in :data:`KNOWN_STATES`.

    The state is encoded as an integer, because a string aggregation buffer would make Spark fall back
    from hash aggregation to sort aggregation, at four times the cost.
    """
    states = F.lit(KNOWN_STATES)
    return F.get(
        states,
        agg_func(F.array_position(states, F.col("state")), order_by).cast("int") - 1,
    )


def poll_word_index(seq: ColumnLike = "poll_seq") -> Column:
    """Return the index of the 64-bit word that holds the poll in its run's bitmap."""
    return F.shiftright(seq, _WORD_SHIFT)


def poll_bitmask(seq: ColumnLike = "poll_seq") -> Column:
    """Return the poll's bitmask within its 64-bit word.

    Aggregating these with ``bit_or`` deduplicates polls and combines up to 64 of them into one row
    before the shuffle, whereas ``count(distinct)`` would shuffle every poll.
    """
    return F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(seq))


def count_polls_through(bits: ColumnLike, seq: ColumnLike) -> Column:
    """Count the polls numbered ``seq`` or lower in the bitmap word that contains ``seq``."""
    return F.bit_count(
        F.call_function("shiftleft", column(bits), _TOP_BIT - _bit_index(seq))
    )


def _bit_index(seq: ColumnLike) -> Column:
    return column(seq).bitwiseAND(_TOP_BIT).cast("int")
