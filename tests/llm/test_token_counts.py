import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from runledger.llm.encoding import tokenizer_file
from runledger.llm.plans import SENTENCEPIECE_MODEL_FILE, word_piece_counts
from runledger.llm.token_counts import (
    COUNT_COLUMNS,
    PieceCounter,
    count_tokens,
    load_sentencepiece_vocabulary,
)
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import documents

WORDS = st.text("abc", min_size=1, max_size=4)


def greedy_pieces(word, vocabulary):
    num_pieces, start = 0, 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * (start > 0) + word[start:end] in vocabulary
        ]
        if not match_ends:
            return None
        num_pieces, start = num_pieces + 1, match_ends[-1]
    return num_pieces


@settings(deadline=None, max_examples=500)
@given(
    st.sets(WORDS, min_size=3),
    st.sets(WORDS, min_size=3),
    st.lists(st.text("abc", min_size=1), min_size=10),
)
def test_automaton_matches_greedy_reference(initial_pieces, continuation_pieces, words):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert list(map(PieceCounter(vocabulary).count, words)) == [
        greedy_pieces(word, vocabulary) for word in words
    ]


def test_counts_match_wordpiece_tokenizer_without_shuffle(spark, tiny_dir):
    pieces = [
        "[UNK]",
        *load_sentencepiece_vocabulary(tokenizer_file(SENTENCEPIECE_MODEL_FILE)),
    ]
    model = models.WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        max_input_chars_per_word=10**6,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    encodings = [(row["doc_id"], tokenizer.encode(row["text"])) for row in rows]
    counts_df = word_piece_counts(spark, tiny_dir)
    assert_rows(
        counts_df,
        [
            (doc_id, len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0))
            for doc_id, encoding in encodings
        ],
    )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("word_pieces(") == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##a\n##b\n##c\n##cdy\n##dz\n,\n#\n")
    counter = PieceCounter.from_file(tmp_path / "vocab.txt")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "abcdz, abz"),
        (5, "a" * 300_000),
        (6, "##a"),
        (6, "##a"),
    ]
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (None, 3, 6, 1),
        (5, 1, 300_000, 0),
        *[(6, 3, 3, 0)] * 2,
    ]
    assert_rows(
        count_tokens(documents(spark, rows), counter).select("doc_id", *COUNT_COLUMNS),
        expected,
    )
    assert count_tokens(documents(spark, []), counter).collect() == []
