"""Format multimodal conversations as ChatML training text.

Each turn is written as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline. The content
is a list of parts, which a visitor writes in order: text as is, and each image, audio clip or document as a single
placeholder. For each placeholder, the visitor records the attachment and its expanded token count.

Every control token starts with ``<|``. Text is escaped by inserting a backslash between those two characters, in
addition to any already there. This prevents injection of turn markers or placeholders and is fully reversible.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runledger.llm.arrays import lengths_to_offsets
from runledger.llm.encoding import Encoder

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_CONTROL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")
_ATTACHMENT_TYPE = pa.struct(
    {
        "type": pa.string(),
        "uri": pa.string(),
        "position": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.struct({"turns": pa.int64(), "overflow": pa.int64()}),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
        "n_tokens": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Settings for attachment token counts. A missing or out-of-range size counts as one patch, second or page."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256


def escape(text: str) -> str:
    """Escape control tokens in ``text``."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one ``(role, content)`` pair per turn."""
    return [
        (unquote(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted_text)
    ]


class TurnFormatter:
    """Visitor that renders the parts of consecutive turns into a single string."""

    def __init__(self, token_config: AttachmentTokenConfig):
        self._expansion = token_config
        self._written: list[str] = []
        self._pending: list[str] = []
        self._position, self._learned = 0, False
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        """The formatted text of all turns visited so far."""
        return "".join(self._written)

    def visit_turn(self, role: str | None, parts: Iterable[dict | None] | None) -> None:
        """Write one turn. Parts of an unknown type are treated as text."""
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._learned = role == "assistant"
        self._write(f"{TURN_START}{quote(role or '')}\n")
        for part in filter(None, parts or ()):
            handlers.get(part["type"], self.visit_text)(part)
        self._flush()
        self._write(f"{TURN_END}\n")

    def visit_text(self, part: dict) -> None:
        """Buffer a text part. Adjacent parts are escaped together because a control token could span them."""
        self._pending.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        """Add an image attachment, counting one token per square patch."""
        patch_cols, patch_rows = (
            math.ceil(_size_or_default(part[dim]) / self._expansion.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach(part, patch_cols * patch_rows)

    def visit_audio(self, part: dict) -> None:
        """Add an audio attachment, counting a fixed number of tokens per second."""
        self._attach(
            part,
            math.ceil(
                _size_or_default(part["seconds"]) * self._expansion.tokens_per_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        """Add a document attachment, counting a fixed number of tokens per page."""
        self._attach(
            part, _size_or_default(part["pages"]) * self._expansion.tokens_per_page
        )

    def _attach(self, part: dict, num_tokens: int) -> None:
        self._flush()
        part_type = part["type"]
        self.attachments.append(
            {
                "type": part_type,
                "uri": part["uri"],
                "position": self._position,
                "n_tokens": num_tokens,
            }
        )
        self._write(f"<|{part_type}|>")

    def _flush(self) -> None:
        text, self._pending = escape("".join(self._pending)), []
        if text and self._learned:
            self.loss_spans.append((self._position, self._position + len(text)))
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._position += len(text)


def text_as_parts(turns_df: DataFrame) -> DataFrame:
    """Add a ``parts`` column to text-only turns, wrapping ``text`` as a single part."""
    text_fields = {"type": F.lit("text"), "text": F.make_valid_utf8("text")}
    fields = [
        text_fields.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in PART_FIELDS.items()
    ]
    return turns_df.withColumn("parts", F.array(F.struct(*fields)))


def format_conversations(
    turns_df: DataFrame,
    encoder: Encoder,
    token_config: AttachmentTokenConfig = AttachmentTokenConfig(),
    segment_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (structs of ``PART_FIELDS``) as training text.

    Returns ``conv_id``, ``segment``, ``text``, ``loss_spans`` covering the assistant's text (code point offsets, end
    exclusive), ordered ``attachments``, and ``n_tokens``, which counts turn markers as one token and placeholders at
    their expanded size. Each conversation produces one row unless its turn numbers reach ``segment_turns``; it is
    then split across tasks, and concatenating ``text`` in ``segment`` order gives the full conversation.

    Turns are sorted by number (nulls last), then by role and content. Duplicate rows are kept. A null role, text
    or parts list is treated as empty, and null IDs are grouped into one conversation. Text is never truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    max_long = F.lit(2**63 - 1)
    turn_number = F.coalesce(F.col("turn").cast("long"), max_long)
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"), turn_number.alias("turn"), "role", "parts"
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "turns").orderBy("turn", "role", "parts")
        )
        - 1
    )
    segments_df = (
        normalized_df.withColumn("turns", F.floor(F.col("turn") / segment_turns))
        .withColumn("overflow", F.floor(row_index / segment_turns))
        .groupBy("conv_id", "turns", "overflow")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias(
                "content"
            )
        )
        .select("conv_id", F.struct("turns", "overflow").alias("segment"), "content")
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(_rows(batches), 500):
            formatted_rows = [
                _format_segment(segment, token_config) for segment in chunk
            ]
            for row, num_tokens in zip(
                formatted_rows,
                _count_formatted_tokens(
                    [row["text"] for row in formatted_rows], encoder
                ),
            ):
                row["n_tokens"] = num_tokens + sum(
                    attachment["n_tokens"] - 1 for attachment in row["attachments"]
                )
            yield pa.RecordBatch.from_pylist(formatted_rows, _SEGMENT_SCHEMA)

    return segments_df.mapInArrow(format_batches, from_arrow_schema(_SEGMENT_SCHEMA))


def audit_formatting(formatted_df: DataFrame) -> DataFrame:
    """Return one row of counts and checksums per formatted conversation, for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text in the loss spans. Hashing is sequential, so one
    task processes all segments of a conversation, but holds only one batch in memory at a time.
    """

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit_rows = (
            _audit_conversation(*conversation)
            for conversation in groupby(_rows(batches), itemgetter("conv_id"))
        )
        for chunk in batched(audit_rows, 5000):
            yield pa.RecordBatch.from_pylist(list(chunk), _AUDIT_SCHEMA)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(audit_batches, from_arrow_schema(_AUDIT_SCHEMA))


def _size_or_default(size: float | None) -> float:
    return size if size is not None and 0 < size < 2**31 else 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 500):
            yield from batch.slice(offset, 500).to_pylist()


def _format_segment(segment: dict, token_config: AttachmentTokenConfig) -> dict:
    formatter = TurnFormatter(token_config)
    for turn in segment["content"]:
        formatter.visit_turn(turn["role"], turn["parts"])
    return segment | {
        "text": formatter.text,
        "loss_spans": formatter.loss_spans,
        "attachments": formatter.attachments,
    }


def _count_formatted_tokens(texts: list[str], encoder: Encoder) -> list[int]:
    """Count the tokens in each formatted text, treating every control token as a single token."""
    split_texts = [_CONTROL_TOKEN_PATTERN.split(text) for text in texts]
    fragment_counts = np.array([len(fragments) for fragments in split_texts])
    _, offsets = encoder.encode(
        pa.array(
            [fragment for fragments in split_texts for fragment in fragments],
            pa.string(),
        )
    )
    return (
        np.diff(offsets[lengths_to_offsets(fragment_counts)]) + fragment_counts - 1
    ).tolist()


def _audit_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"), 0
    )
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_attachments"] += len(segment["attachments"])
        totals["n_tokens"] += segment["n_tokens"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
