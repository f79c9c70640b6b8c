"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from runledger.llm.arrays import sliding_uint64


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer sequence, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    alphabet_size = int(text.max()) + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, size + 2) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return _merge_nonsample_suffixes(
        text, pairs, _sort_sample_suffixes(text, pairs, alphabet_size)
    )


def equal_to_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of suffixes that share their first ``length`` bytes (at least 8) with the previous entry."""
    words = sliding_uint64(data)
    last_words = words[suffixes + (length - 8)]
    candidates = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    curr = suffixes[candidates]
    prev = suffixes[candidates - 1]
    is_equal = np.zeros(len(suffixes), bool)
    is_equal[candidates] = np.all(
        [
            words[shift:][curr] == words[shift:][prev]
            for shift in range(0, length - 7, 8)
        ],
        0,
    )
    return is_equal


def _sort_sample_suffixes(
    text: np.ndarray, pairs: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on the ranks to break ties."""
    size = len(text) - 3
    # The residue-1 ranks must end with a padded triple so that suffix comparisons never cross into residue 2.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * alphabet_size + text[2:][sample]
    order = np.argsort(triples)
    sorted_triples = triples[order]
    ranks = np.zeros(len(sample), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_triples[1:] != sorted_triples[:-1])
    del triples, sorted_triples
    if ranks[order[-1]] < len(sample) - 1:
        order = build_suffix_array(ranks)
    sample = sample[order]
    return sample[1:] if sample[0] == size else sample


def _merge_nonsample_suffixes(
    text: np.ndarray, pairs: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Merge in the suffixes at positions 0 modulo 3, comparing one or two symbols and then the sample ranks."""
    size = len(text) - 3
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    symbol_keys = text[:size] * (size + 2) + rank[1:-1]
    pair_keys = pairs[:size] * (size + 2) + rank[2:]
    nonsample = 3 * np.argsort(symbol_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = (
        np.arange(len(nonsample))
        + np.searchsorted(
            symbol_keys[np.compress(is_mod1, sample)], symbol_keys[nonsample]
        )
        + np.searchsorted(
            pair_keys[np.compress(~is_mod1, sample)], pair_keys[nonsample]
        )
    )
    merged = np.empty(size, np.int64)
    is_free = np.ones(size, bool)
    merged[positions], is_free[positions] = nonsample, False
    merged[np.flatnonzero(is_free)] = sample
    return merged
