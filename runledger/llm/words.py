"""Vectorised word tokenisation and hashing for batches of texts."""

import numpy as np

from runledger.llm import arrays


class TokenizedTexts:
    """A buffer of texts split into words on ASCII whitespace, with A to Z lower-cased.

    ``offsets`` holds the boundaries of each text's range of word indices.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray):
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        self._chunks = arrays.sliding_uint64(
            data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        chunk_counts = (self._sizes + 7) >> 3
        offsets = arrays.lengths_to_offsets(chunk_counts)
        chunk_indices = arrays.concat_ranges(0, chunk_counts)
        chunks = self._chunks[np.repeat(self._starts, chunk_counts) + 8 * chunk_indices]
        chunks[offsets[1:] - 1] <<= (8 * (-self._sizes & 7)).astype(np.uint64)
        sums = np.add.reduceat(
            arrays.mix64(
                chunks + chunk_indices.view(np.uint64) * arrays.GOLDEN_RATIO_64
            ),
            offsets[:-1],
        )
        return arrays.mix64(sums + self._sizes.view(np.uint64))

    def stem_hashes(self, prefix_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``prefix_bytes`` bytes (at most 7) of each word."""
        prefixes = self._chunks[self._starts] << (
            64 - 8 * np.minimum(self._sizes, prefix_bytes)
        ).astype(np.uint64)
        return arrays.mix64(prefixes + np.uint64(prefix_bytes))

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

        A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
        """
        text_starts = self.offsets[:-1]
        word_counts = np.diff(self.offsets)
        n_words = len(self._starts)
        padded_hashes = np.pad(self.hashes(), (0, width))
        rolling_hashes = np.zeros(n_words, np.uint64)
        text_hashes = np.zeros(len(word_counts), np.uint64)
        for length in range(1, width + 1):
            rolling_hashes = (
                rolling_hashes * arrays.GOLDEN_RATIO_64
                + padded_hashes[length - 1 :][:n_words]
            )
            text_hashes[word_counts == length] = rolling_hashes[
                text_starts[word_counts == length]
            ]
        is_short = (word_counts > 0) & (word_counts < width)
        rolling_hashes[text_starts[is_short]] = text_hashes[is_short]
        shingles = arrays.mix64(rolling_hashes)
        shingle_counts = np.where(is_short, 1, np.maximum(word_counts - width + 1, 0))
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(text_starts, shingle_counts)
        )
        return [
            text_shingles[arrays.run_offsets(text_shingles)[:-1]]
            for text_shingles in sorted_shingles
        ]
