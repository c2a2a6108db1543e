from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from stridelake.llm.queries import vocabulary_path
from stridelake.llm.wordpiece import PieceCounter, count_tokens, read_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of

WORD_STRATEGY = st.text("abé", min_size=1, max_size=4)


def build_reference_wordpiece(pieces):
    vocabulary = {piece: i for i, piece in enumerate(["[UNK]", *pieces])}
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


def brute_force(tokenizer, text):
    tokens = [
        token.value for word in words_of(text) for token in tokenizer.tokenize(word)
    ]
    return len(words_of(text)), len(tokens), tokens.count("[UNK]")


@given(
    st.sets(WORD_STRATEGY | WORD_STRATEGY.map("##{}".format), max_size=40),
    st.lists(st.text("abé", min_size=1), min_size=1),
)
def test_automaton_counts_match_greedy_tokenization(pieces, words):
    reference = build_reference_wordpiece(pieces)
    counter = PieceCounter(pieces)
    expected = [
        sum(token.value != "[UNK]" for token in reference.tokenize(word))
        for word in words
    ]
    for repeats in (1, 40):
        assert counter.count(pa.array(words * repeats)).tolist() == expected * repeats


def test_repeated_partial_matches_of_long_piece_take_linear_time():
    assert PieceCounter(["a", "##a", "##" + "a" * 5000 + "b"]).count(
        pa.array(["a" * 500_000])
    ).tolist() == [500_000]


def test_counts_tokens_for_every_row_without_truncation(spark):
    pieces = read_pieces(vocabulary_path("piece_bpe_32k.model"))
    reference = build_reference_wordpiece(pieces)
    counter = PieceCounter(pieces)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, generate_text(1, 100_000, "de")),
    ]
    actual = count_tokens(documents(spark, rows), counter).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, *brute_force(reference, text)) for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, []), counter).collect() == []


def test_reads_plain_text_vocabulary_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n##ne\n")
    counter = PieceCounter(read_pieces(str(tmp_path / "vocab.txt")))
    assert counter.count(pa.array(["undone", "done", "und"])).tolist() == [3, 0, 0]
