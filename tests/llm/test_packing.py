import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runledger.llm.encoding import Encoder, tokenizer_file
from runledger.llm.packing import assemble_sequences, pack_pieces
from runledger.llm.plans import TOKENIZER_FILE, packed_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [
    *"   \n\t\x1c\x85\xa0\u2003\u3000a1'.,<é漢😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_encoders(request):
    return Encoder(tokenizer_file(request.param)), Tokenizer.from_file(
        str(tokenizer_file(request.param))
    )


def ids_with_separator(texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
@example(["\n\n", "a"])
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_sequences_concatenate_all_rows_in_order(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 20_000)),
        *[(20, "twice")] * 2,
        (21, prose(2, 11)),
    ]
    pieces_df = pack_pieces(
        documents(spark, rows),
        Encoder(tokenizer_file(TOKENIZER_FILE)),
        sequence_length=100,
    )
    sequences = (
        assemble_sequences(pieces_df, 100, padding=7).orderBy("sequence_id").collect()
    )
    expected_ids = [
        token
        for token_ids in ids_with_separator(text for _, text in rows)
        for token in token_ids
    ]
    packed_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert packed_ids == expected_ids + [7] * (-len(expected_ids) % 100)
    assert [
        piece.doc_id
        for row in sequences
        for piece in row.boundaries
        if piece.start == 0
    ] == [doc_id for doc_id, _ in rows]


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_pieces(spark):
    encoder = Encoder(tokenizer_file(TOKENIZER_FILE))
    [sequence] = assemble_sequences(
        pack_pieces(documents(spark, [(1, "one two three")]), encoder)
    ).collect()
    assert (sequence.length, len(sequence.ids)) == (4, 16)
    assert pack_pieces(documents(spark, []), encoder).collect() == []


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    token_ids_by_doc = dict(zip(table["doc_id"], ids_with_separator(table["text"])))
    position, packed_counts = 0, defaultdict(int)
    for piece in (
        packed_pieces(spark, tiny_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 1024
        ) and piece.offset + piece.length <= 1024
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
