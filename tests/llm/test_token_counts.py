import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from depotmart.errors import SettingError
from depotmart.llm.token_counts import PieceCounter, Vocabulary, count_tokens
from depotmart.llm.tokenizing import resolve_tokenizer_path
from tests.llm.texts import documents, generate_text

VOCABULARY_STRATEGY = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=25)


def brute_force_piece_count(word: str, vocabulary: Vocabulary) -> int | None:
    candidates, num_pieces = vocabulary.initial, 0
    while word:
        longest_match = max(filter(word.startswith, candidates), key=len, default=None)
        if not longest_match:
            return None
        candidates = vocabulary.continuing
        num_pieces = num_pieces + 1
        word = word.removeprefix(longest_match)
    return num_pieces


def make_word_piece_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    initial = (piece for piece in vocabulary.initial if not piece.startswith("##"))
    pieces = ["[UNK]", *initial, *(f"##{piece}" for piece in vocabulary.continuing)]
    token_ids = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=14), max_size=20),
)
def test_piece_counter_agrees_with_greedy_longest_match(initial, continuing, words):
    vocabulary = Vocabulary(initial, continuing)
    counter = PieceCounter(vocabulary)
    assert list(map(counter.count, words)) == [
        brute_force_piece_count(w, vocabulary) for w in words
    ]


def test_piece_counter_handles_long_word_with_repeated_partial_matches():
    counter = PieceCounter(Vocabulary.of_pieces(["a", "##a", "##" + "a" * 5000 + "b"]))
    assert counter.count("a" * 300_000) == 300_000


def test_token_counts_match_word_piece_tokenizer(spark):
    vocabulary = Vocabulary.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    tokenizer = make_word_piece_tokenizer(vocabulary)
    edge_case_text = "Unbelievable, isn't it? «3.14»\xa0a+b　\U00013000x ## \x1c"
    rows = [
        (1, generate_text(1, 20_000)),
        (2, edge_case_text),
        (2, edge_case_text),
        (None, " \n"),
        (4, ""),
        (5, None),
    ]

    def expected_counts(text: str) -> tuple[int, int, int]:
        ids = tokenizer.encode(text).ids
        return (
            len(tokenizer.pre_tokenizer.pre_tokenize_str(text)),
            len(ids),
            ids.count(0),
        )

    actual = count_tokens(documents(spark, rows), vocabulary).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, *expected_counts(text or "")) for doc_id, text in rows
    ]
    assert actual[1].n_unknown
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_loads_txt_and_json_and_rejects_byte_bpe(tmp_path):
    vocabulary = Vocabulary(frozenset({"[UNK]", "un"}), frozenset({"able"}))
    (tmp_path / "pieces.txt").write_text("[UNK]\nun\n##able")
    make_word_piece_tokenizer(Vocabulary.of_pieces(["un", "##able"])).save(
        str(tmp_path / "pieces.json")
    )
    assert {Vocabulary.load(str(path)) for path in tmp_path.iterdir()} == {vocabulary}
    with pytest.raises(SettingError):
        Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.json"))
