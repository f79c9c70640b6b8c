"""WordPiece token counts in linear time (LinMaxMatch; Song, Salcianu, Song, Dopson and Zhou, 2021).

Greedy WordPiece tokenisation repeatedly matches the longest vocabulary piece, which requires backtracking.
Here each node of the vocabulary trie stores a failure link to follow when no edge matches, and the number of
pieces completed by following it. Each character is read once, and the pieces are never materialized.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import lengths_to_offsets, iter_text_chunks

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Words are split on whitespace, and each punctuation mark or ASCII symbol counts as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _WITHIN_WORD = 0, 1
_CACHED_CHUNKS, _LONGEST_CACHED = 2**18, 32


class PieceCounter:
    """Token-counting automaton for a WordPiece vocabulary in which ``##`` marks continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_WITHIN_WORD, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceCounter":
        """Load the vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``."""
        if Path(path).suffix != ".model":
            return cls(Path(path).read_text(encoding="utf-8").split("\n"))
        return cls(load_sentencepiece_vocabulary(path))

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or ``None`` if greedy matching fails."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node is None:
                    return None
            node = edges[node][character]
        while node != _WITHIN_WORD:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
            if node is None:
                return None
        return n_pieces

    def tally(self, text: str) -> tuple[int, int, int]:
        """Return the ``COUNT_COLUMNS`` values for a text. An unmatched word counts as one unknown token."""
        counts = [self.count(word) for word in _WORD_PATTERN.findall(text)]
        n_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + n_unknown, n_unknown

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _WITHIN_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, parent: int, character: str) -> tuple[int | None, int]:
        """Compute the failure link and pop count for a non-terminal node."""
        node = self._failure[parent]
        pop_count = self._popped[parent]
        while node is not None and character not in self._edges[node]:
            node, pop_count = self._failure[node], pop_count + self._popped[node]
        return (None, 0) if node is None else (self._edges[node][character], pop_count)


def load_sentencepiece_vocabulary(path: str | Path) -> list[str]:
    """Load a SentencePiece model's text pieces in WordPiece notation. Single characters may also start words."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = [model.id_to_piece(i) for i in piece_ids]
    word_pieces = {
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
    }
    return sorted(
        piece
        for piece in word_pieces | {piece for piece in pieces if len(piece) == 1}
        if piece.strip("▁")
    )


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` counts for ``text``, without a shuffle.

    Matching is case-sensitive, with no limit on text or word length. Null and blank texts get zero counts, and
    duplicate rows get the same counts. Existing columns with these names are overwritten; all other columns are
    preserved. Empty input produces empty output.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_tally = lru_cache(_CACHED_CHUNKS)(counter.tally)

        def compute_counts(texts: pa.Array) -> pa.Array:
            chunks = pc.ascii_split_whitespace(texts.fill_null(""))
            encoded = chunks.flatten().dictionary_encode()
            distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
            chunk_counts = [
                (cached_tally if len(chunk) <= _LONGEST_CACHED else counter.tally)(
                    chunk
                )
                for chunk in distinct_chunks
            ]
            indices = encoded.indices.to_numpy()
            offsets = chunks.offsets.to_numpy()
            columns = np.array(chunk_counts, np.int64).reshape(-1, len(COUNT_COLUMNS)).T
            return pa.StructArray.from_arrays(
                [
                    np.diff(lengths_to_offsets(column[indices])[offsets])
                    for column in columns
                ],
                COUNT_COLUMNS,
            )

        for texts in batches:
            yield pa.concat_arrays(
                [compute_counts(sub_batch) for sub_batch in iter_text_chunks(texts)]
            )

    counts_df = docs.withColumn("n_tokens", count_tokens_udf(F.make_valid_utf8("text")))
    return counts_df.withColumns(
        {name: F.col("n_tokens")[name] for name in COUNT_COLUMNS}
    )
