from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from flowcast.llm import queries
from flowcast.llm.token_counts import (
    LongestMatchAutomaton,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import (
    collect_by_id,
    collect_records,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan

WORD_PIECE_SETS = st.frozensets(st.text("abc", min_size=1, max_size=4), max_size=12)
SMALL_VOCABULARY = Vocabulary(
    frozenset(["a", "abcdx", ",", "é"]), frozenset(["a", "b", "c", "cdy", "dz"])
)


def count_tokens_greedy(word, vocabulary):
    pieces, count = vocabulary.first, 0
    while word:
        longest = max((p for p in pieces if word.startswith(p)), key=len, default=None)
        if longest is None:
            return None
        pieces, word, count = vocabulary.later, word[len(longest) :], count + 1
    return count


@given(
    WORD_PIECE_SETS,
    WORD_PIECE_SETS,
    st.lists(st.text("abc", min_size=1, max_size=10), min_size=1),
)
def test_automaton_equals_greedy_matching(initial_pieces, continuation_pieces, words):
    for vocabulary in (
        Vocabulary(initial_pieces, continuation_pieces),
        Vocabulary(initial_pieces | {"a"}, continuation_pieces | set("abc")),
    ):
        automaton = LongestMatchAutomaton(vocabulary)
        assert list(map(automaton.count, words)) == [
            count_tokens_greedy(w, vocabulary) for w in words
        ]


def test_query_matches_word_piece_tokenizer(spark, small_dir):
    vocabulary = read_vocabulary(
        queries.resolve_tokenizer_path(queries.WORD_PIECE_FILE)
    )
    pieces = ["[UNK]", *vocabulary.first, *(f"##{piece}" for piece in vocabulary.later)]
    token_ids = {
        piece: token_id for token_id, piece in enumerate(dict.fromkeys(pieces))
    }
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10_000))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    counts = queries.token_counts(spark, small_dir)
    assert "Exchange" not in get_executed_plan(counts)
    actual = {doc_id: row["n_tokens"] for doc_id, row in collect_by_id(counts).items()}
    docs = collect_records(queries.load(spark, small_dir, "documents"))
    assert actual == {row["doc_id"]: len(tokenizer.encode(row["text"])) for row in docs}


def test_handles_edge_case_rows(spark):
    long_word = "a" * 200_000
    rows = [
        (1, "abcdz,é\N{NBSP}zz"),
        (2, None),
        (None, " "),
        (4, long_word),
        (5, "a"),
        (5, "a"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "n_tokens")
    expected = [(1, 4, 7, 1), (2, 0, 0, 0), (None, 0, 0, 0), (4, 1, len(long_word), 0)]
    assert_rows(count_tokens(docs, SMALL_VOCABULARY), expected + 2 * [(5, 1, 1, 0)])
    assert_rows(count_tokens(table(spark, []), SMALL_VOCABULARY), [])


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##do\n##ne\n")
    assert read_vocabulary(str(tmp_path / "pieces.txt")) == ({"un"}, {"do", "ne"})
