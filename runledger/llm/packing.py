"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenises each partition and records each document's offset within it. The second converts these
to global offsets using prefix sums of the partition totals, so no token data is shuffled to compute positions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm import arrays
from runledger.llm.encoding import Encoder
from runledger.llm.working_tables import materialize
from runledger.operators.joins import broadcast_if_small

ID_BYTES = 4

_TOKENISED_SCHEMA = "doc_id long, part int, before long, doc_tokens long, ids binary"
_MAX_BROADCAST_PARTS = 4_000_000


def pack_pieces(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Concatenate the documents' tokens, appending ``separator_id`` to each, and split into fixed-length sequences.

    Returns one boundary record per piece of a document in a sequence: ``doc_id``, its ``start`` in the document,
    its ``length``, its ``ids`` (little-endian uint32), the document's total ``doc_tokens``, its ``sequence_id``
    and its ``offset`` in that sequence. Only the last sequence can be short.

    Documents keep the input's partition and row order. That order is fixed once the first pass is materialized,
    so task retries cannot change it. A null or empty text produces only the separator. Every row is packed,
    including duplicates and rows with a null id. Long texts span as many sequences as needed. Other columns
    are ignored, and empty input returns no rows.
    """

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(
                arrays.unpack_binary(batch["text"])[1], 2**21
            ):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], separator_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "part": np.full(len(offsets) - 1, partition_id, np.int32),
                        "before": token_offset + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": arrays.pack_binary(ids, offsets),
                    }
                )
                token_offset += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    tokenised = materialize(
        texts.mapInArrow(tokenise_partition, _TOKENISED_SCHEMA), "tokens"
    )
    partition_totals = tokenised.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"),
    )
    doc_start = F.col("first")
    sequence_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest(doc_start, sequence_start)
    piece_end = F.least(
        doc_start + F.col("doc_tokens"), sequence_start + sequence_length
    )
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length:d}, (first + doc_tokens - 1) div {sequence_length:d})"
    )
    return (
        tokenised.join(
            broadcast_if_small(partition_offsets, _MAX_BROADCAST_PARTS), "part"
        )
        .withColumn("first", F.col("base") + F.col("before"))
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            (piece_start - doc_start).alias("start"),
            (piece_end - piece_start).alias("length"),
            F.substring(
                "ids",
                (piece_start - doc_start) * ID_BYTES + 1,
                (piece_end - piece_start) * ID_BYTES,
            ).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``length`` and piece ``boundaries``.

    A short sequence is right-padded with ``padding``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    length = F.col("length")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count(length) == 1, length).otherwise(sequence_length)
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.rpad(
                ids,
                padded_length * ID_BYTES,
                F.lit(padding.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            "length",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )
