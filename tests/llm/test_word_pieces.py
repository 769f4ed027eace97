from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from pointledger.llm import queries
from pointledger.llm.word_pieces import (
    LongestMatchAutomaton,
    count_word_pieces,
    read_vocabulary,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def greedy_count(word, vocabulary):
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        match_ends = [
            n
            for n in range(start + 1, len(word) + 1)
            if prefix + word[start:n] in vocabulary
        ]
        if not match_ends:
            return 0
        start, count = max(match_ends), count + 1
    return count


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.sets(PIECES, min_size=5, max_size=40),
    st.lists(st.text("abc", max_size=12), min_size=5),
)
def test_automaton_matches_greedy_search(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(w) for w in words] == [
        greedy_count(w, vocabulary) for w in words
    ]


def test_handles_edge_case_rows(spark):
    vocabulary = ["a", "abcdx", "##a", "##b", "##c", "##cdy", "##dz", ","]
    expected = [
        (1, "abcdz abcd,a", (4, 7, 1)),
        (1, "abcdz abcd,a", (4, 7, 1)),
        (2, None, (0, 0, 0)),
        (3, " \n", (0, 0, 0)),
        (4, "a\u00a0A ##a", (5, 5, 3)),
        (None, "a" * 200_000, (1, 200_000, 0)),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in expected]), "n_tokens"
    )
    result_rows = count_word_pieces(df, vocabulary).collect()
    actual = [
        (r.doc_id, r.text, (r.n_words, r.n_tokens, r.n_unknown)) for r in result_rows
    ]
    assert sorted(actual, key=repr) == expected
    assert_conflicting_columns_preserved(result_rows[0])
    assert count_word_pieces(create_documents_df(spark, []), vocabulary).collect() == []


def test_job_matches_reference_word_piece_tokenizer(spark, small_dir):
    pieces = read_vocabulary(queries.tokenizer_path("piece_bpe_32k.model"))
    token_ids = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"[^\s\p{P}\p{S}]+|\S"), "removed", True
    )
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").collect()

    counts_df = queries.word_piece_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = {row.doc_id: len(tokenizer.encode(row.text).ids) for row in documents}
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == expected
