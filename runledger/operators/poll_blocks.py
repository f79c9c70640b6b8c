"""Group polls into blocks of consecutive sequence numbers, for operations on adjacent polls.

The poll feed is by far the largest table. Deduplicating and then sorting it would shuffle every
poll at least twice. Instead, a hash aggregate assigns each poll to a slot in a block during the
scan. Duplicates map to the same slot, and only whole blocks are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY
from runledger.operators.sequences import Sequences

_BLOCK_SIZE = 16


def poll_blocks(
    polls: DataFrame, columns: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run, ``by`` group and block, with ``poll_seq`` set to the block's lower bound.

    ``polls`` is an ordered array of the block's distinct polls, with ``poll_seq``, ``polled_at`` and ``columns``.
    The columns must have fixed-width types, such as timestamps or booleans.
    """
    field_names = ["polled_at", *columns]

    def build_slot_sql(slot: int) -> str:
        agg_exprs = {
            name: f"max({name}) FILTER (WHERE slot = {slot})" for name in field_names
        }
        fields = ", ".join(f"{expr} AS {name}" for name, expr in agg_exprs.items())
        return f"IF({agg_exprs['polled_at']} IS NULL, NULL, struct(block + {slot} AS poll_seq, {fields}))"

    seq = F.col("poll_seq")
    return (
        polls.withColumns(
            {
                "block": seq.bitwiseAND(-_BLOCK_SIZE),
                "slot": seq.bitwiseAND(_BLOCK_SIZE - 1),
            }
        )
        .groupBy(*RUN_KEY, *by, "block")
        .agg(
            F.expr(
                f"array_compact(array({', '.join(map(build_slot_sql, range(_BLOCK_SIZE)))}))"
            ).alias("polls")
        )
        .withColumnRenamed("block", "poll_seq")
    )


def with_previous_poll(polls: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return each distinct poll as a ``poll`` struct, with the run's preceding poll by ``poll_seq`` as ``previous``.

    Only a block's first poll has its predecessor in another block, so only boundary polls are shuffled again.
    """
    blocks = poll_blocks(polls, columns)
    boundaries = blocks.select(
        *RUN_KEY,
        "poll_seq",
        F.get("polls", 0).alias("poll"),
        F.element_at("polls", -1).alias("last"),
    )
    first_polls = Sequences.of_polls().look_back(
        boundaries, 1, lambda window: {"previous": F.lag("last").over(window)}
    )
    remaining_polls = (
        explode_blocks(blocks)
        .filter(F.col("place") > 0)
        .withColumn("previous", poll_at_offset(-1))
    )
    output_columns = [*RUN_KEY, "poll", "previous"]
    # Repartition the first polls so that their sort and the caller's aggregation do not share one task's memory.
    return (
        first_polls.repartition(*RUN_KEY, "poll_seq")
        .select(output_columns)
        .union(remaining_polls.select(output_columns))
    )


def group_consecutive_polls(polls: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group consecutively numbered polls with equal ``by`` values, returning the first poll and a ``polls`` count.

    Groups are also split at block boundaries, so adjacent groups may have the same ``by`` values.
    """
    # Gaps and islands: poll_seq minus the array index is constant within a consecutive group.
    offsets = F.transform("polls", lambda poll, i: poll["poll_seq"] - i)
    first_poll = F.element_at(
        "polls", F.array_position("offsets", F.col("offset")).cast("int")
    )
    poll_count = F.size("offsets") - F.size(F.array_remove("offsets", F.col("offset")))
    return (
        poll_blocks(polls, by=by)
        .withColumn("offsets", offsets)
        .withColumn("offset", F.explode(F.array_distinct("offsets")))
        .select(
            *RUN_KEY,
            *by,
            *[first_poll[name].alias(name) for name in ("poll_seq", "polled_at")],
            poll_count.alias("polls"),
        )
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``poll``. Use :func:`poll_at_offset` to access other polls in the block."""
    return blocks.select("*", F.posexplode_outer("polls").alias("place", "poll"))


def poll_at_offset(offset: int) -> Column:
    """Return the poll ``offset`` positions ahead in the same block, or null. Use on :func:`explode_blocks` output."""
    return F.get("polls", F.col("place") + offset)
