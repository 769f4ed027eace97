import random
from itertools import product

import numpy as np
import pytest

from pointledger.llm import crf, language_id
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(8)
    rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return [*rows, (90, None, "fr"), (91, "123", "fr"), (92, "unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    df = with_conflicting_columns(create_documents_df(spark, labelled), "draw", "words")
    return language_id.train_language_model(df)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(3, size=12)

    marginals = np.zeros((12, 3))
    expected_transition_grad = np.zeros((3, 3))
    for rows in filter(len, np.split(np.arange(12), np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(rows))))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(
            scores[rows, paths].sum(axis=1) + transition_scores.sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[rows, path] += probability
            np.add.at(expected_transition_grad, (path[:-1], path[1:]), probability)
        np.subtract.at(
            expected_transition_grad, (labels[rows[:-1]], labels[rows[1:]]), 1
        )

    score_grad, transition_grad = crf.compute_gradients(
        scores, lengths, transitions, labels
    )
    assert crf.compute_marginals(scores, lengths, transitions) == pytest.approx(
        marginals
    )
    assert score_grad == pytest.approx(marginals - np.eye(3)[labels])
    assert transition_grad == pytest.approx(expected_transition_grad)


def test_labels_words_in_code_switched_text(spark, model):
    rng = random.Random(9)
    expected = [lang for lang in rng.choices(list(SYLLABLES), k=40) for _ in range(10)]
    mixed_text = " ".join(generate_text(rng, 1, lang) for lang in expected)
    # `er` occurs in two of the synthetic languages, so only context can disambiguate it.
    rows = [(1, mixed_text), (2, "thing er whly"), (3, "schung er keitü"), (4, None)]
    labelled_df = language_id.label_words(create_documents_df(spark, rows), model)
    actual = [row.words for row in sorted(labelled_df.collect())]
    assert (
        np.mean(
            [word.lang == lang for word, lang in zip(actual[0], expected, strict=True)]
        )
        > 0.96
    )
    assert (actual[1][1].lang, actual[2][1].lang, actual[3]) == ("en", "de", [])


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(10)
    long_text = f"{generate_text(rng, 10_000, 'en')} {generate_text(rng, 30_000, 'es')}"
    trilingual_text = " ".join(generate_text(rng, 30, lang) for lang in SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        *[(4, "KEITÜ, 7")] * 2,
        (None, long_text),
        (5, trilingual_text),
    ]
    rows += [(6, f"{generate_text(rng, 30, 'de')} {generate_text(rng, 30, 'es')}")]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "lang_pred"
    )
    actual = language_id.identify_languages(df, model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in actual}
    assert model.languages == ["de", "en", "es"] and len(actual) == len(rows)
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0)
    assert predictions[4][0] == "de" and predictions[None] == (
        "es",
        pytest.approx(0.75, abs=0.02),
    )

    filtered = language_id.filter_by_language_share(df, model).collect()
    assert sorted((row.doc_id for row in filtered), key=repr) == [4, 4, 6, None]
    assert_conflicting_columns_preserved(filtered[0], "score", "lang_pred")


def test_training_is_invariant_to_partitioning_and_duplicates(spark, labelled):
    dfs = create_documents_df(spark, labelled, 1), create_documents_df(
        spark, labelled[::-1] * 2, 5
    )
    first, second = (language_id.train_language_model(df, 40, 200) for df in dfs)
    assert np.array_equal(first.weights, second.weights)


def test_empty_table(spark, model):
    assert (
        language_id.identify_languages(create_documents_df(spark, []), model).collect()
        == []
    )
    empty_model = language_id.train_language_model(create_documents_df(spark, []))
    predictions_df = language_id.identify_languages(
        create_documents_df(spark, [(1, "a")]), empty_model
    )
    assert predictions_df.first().lang_pred == "und"
