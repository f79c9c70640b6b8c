"""Token ids of many texts at once, from a ``tokenizers`` file."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from runledger.llm import arrays

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES, _WORDS_JOINED = 2**24, 256
# First bytes of the characters that are white space in Unicode but not in ASCII.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A file in the folder of tokenizers, which the environment variable ``TOKENIZER_DIR`` names by default."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Gives the ids that the tokenizer gives with ``add_special_tokens=False``.

    The file's content travels with the encoder, so executors need not see it. A plain byte-level tokenizer
    never merges across the blank before a word, nor a letter with the punctuation after it. Its texts are cut
    at those places, and each distinct word is encoded once.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._opens_word = _safe_split_mask(json.loads(self._definition))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts as unsigned 32-bit numbers, and the texts' offsets into them. Null is empty."""
        data, offsets = arrays.unpack_binary(texts)
        is_cut = self._before_words(data, offsets)
        if self._opens_word.any():
            stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
            is_cut[stops + 1] = (data[stops] | 32) - np.uint8(ord("a")) < 26
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = arrays.pack_binary(data, cuts).dictionary_encode()
        ids, word_offsets = arrays.unpack_binary(
            self._ids_of(words.dictionary).take(words.indices), _TOKEN_ID_DTYPE
        )
        return ids, word_offsets[np.searchsorted(cuts, offsets)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes of text each id of a byte-level vocabulary stands for."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.fromiter(map(len, tokens), np.int64)

    def _before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For every position and the end, whether a blank stands there that a word of the same text follows."""
        flags = np.zeros(len(data) + 1, bool)
        blanks = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        flags[blanks] = self._opens_word[data[blanks + 1]]
        flags[offsets - 1] = False
        return flags

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The packed ids of distinct words. The cache keeps those met first, which include all frequent ones."""
        places = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        sources = np.full(len(words), -1)
        sources[places[places >= 0]] = np.flatnonzero(places >= 0)
        data, offsets = arrays.unpack_binary(words)
        joinable = self._before_words(data, offsets)[offsets[:-1]]
        joined = np.flatnonzero((sources < 0) & joinable)
        single = np.flatnonzero((sources < 0) & ~joinable)
        new = np.concatenate([joined, single])
        sources[new] = len(self._known_ids) + np.arange(len(new))
        encoded = [
            self._encode_joined(words.take(joined)),
            self._encode_each(words.take(single)),
        ]
        ids = pa.concat_arrays([self._known_ids, *encoded])
        if ids.nbytes + self._known_words.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(new)]),
                ids,
            )
        return ids.take(sources)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        def packed_ids(text: bytes) -> bytes:
            [encoding] = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            return np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()

        return pa.array(map(packed_ids, texts.tolist()), pa.binary())

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words that begin with a blank as one text, which halves their cost, and part the ids by bytes."""
        data, offsets = arrays.unpack_binary(words)
        texts = arrays.pack_binary(
            data, np.append(offsets[:-1:_WORDS_JOINED], offsets[-1])
        )
        ids = arrays.unpack_binary(self._encode_each(texts), _TOKEN_ID_DTYPE)[0]
        return arrays.pack_binary(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )


def _safe_split_mask(definition: dict) -> np.ndarray:
    """For every byte, whether a text may be cut before a blank that this byte follows."""
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    plain = (
        definition["normalizer"] is None
        and (splitter.get("type"), splitter.get("add_prefix_space"))
        == ("ByteLevel", False)
        and splitter.get("use_regex", True)
        and not any(
            re.search(r"[^!-~]|[.,]", own["content"]) or own["lstrip"] or own["rstrip"]
            for own in added
        )
    )
    openers = (np.arange(256) > ord(" ")) & plain
    openers[
        _UNICODE_SPACE_LEAD_BYTES + [token["content"].encode()[0] for token in added]
    ] = False
    return openers
