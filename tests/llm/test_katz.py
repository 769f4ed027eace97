import math
import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from pointledger.llm import katz
from pointledger.llm.arrays import hash_rows
from pointledger.llm.batches import unpack_records
from pointledger.llm.ngram_tables import NgramEntries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

END, UNKNOWN = " end", " unknown"


class ReferenceKatz:
    """Textbook recursive Katz backoff using dicts, with backoff weights summed over unseen words."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.positions(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        self.discounts = []
        for size in range(order):
            count_of_counts = Counter(
                c for h, n in self.after.items() if len(h) == size for c in n.values()
            )
            self.discounts.append(
                katz.good_turing_discounts([count_of_counts[c] for c in range(7)])
            )
        self.distribution = cache(self.distribution)

    def positions(self, text):
        tokens = [END, *words(text), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i]

    def distribution(self, context):
        lower_order = self.distribution(context[1:]) if context else {UNKNOWN: 1.0}
        if not (counts := self.after.get(context)):
            return lower_order
        discounted = {
            w: c * self.discounts[len(context)][min(c, 6)] for w, c in counts.items()
        }
        total = counts.total() + (discounted == counts)
        unseen = {word: p for word, p in lower_order.items() if word not in discounted}
        weight = (1 - sum(discounted.values()) / total) / sum(unseen.values())
        return {w: c / total for w, c in discounted.items()} | {
            w: p * weight for w, p in unseen.items()
        }

    def score(self, text):
        return sum(
            math.log10(
                self.distribution(context)[word if word in self.after[()] else UNKNOWN]
            )
            for context, word in self.positions(text)
        )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 60)).title() for _ in range(40)]
    return texts + texts[:2] + ["always together"] * 9 + EDGE_CASE_TEXTS


@pytest.fixture(scope="module", params=[1, 2, 3])
def model(request, spark, training):
    df = with_conflicting_columns(
        create_documents_df(spark, enumerate(training)), "shard", "records"
    )
    return katz.train_katz(df, request.param)


def test_scores_match_reference(spark, training, model, monkeypatch):
    monkeypatch.setattr(katz, "_SCORED_TOKENS_PER_SHARD", 1000 // model.shards)
    rng = random.Random(2)
    texts = [
        *training,
        "always apart",
        "never seen",
        *(generate_text(rng, 30) for _ in range(10)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[-1])]
    scored = katz.score_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "score"), model
    ).collect()

    reference = ReferenceKatz(training, model.order)
    counts = reference.after[()]
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        token_counts = [counts[token] for token in [*words(text), END]]
        base_score = sum(
            math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(text)), rel=1e-9
        )


def test_probabilities_sum_to_one_for_stored_contexts(spark, model):
    entries = {}
    for size in range(1, model.order + 1):
        arrow_table = (
            katz.KatzModel.load(spark, model.folder).table(spark, size).toArrow()
        )
        entries |= {
            tuple(entry["words"]): entry
            for entry in unpack_records(arrow_table, model.layout(size))
        }

    entries_by_key = {
        hash_rows(entry["words"][None])[0]: entry for entry in entries.values()
    }

    def fetch_entries(size, keys):
        default_entry = np.zeros(1, model.layout(size))[0]
        return np.array(
            [entries_by_key.get(key, default_entry) for key in keys],
            default_entry.dtype,
        )

    vocabulary = [ngram[0] for ngram in entries if len(ngram) == 1] + [12345]
    contexts = [ngram for ngram in entries if len(ngram) == model.order - 1] or [()]
    for context in contexts[:: len(contexts) // 100 + 1]:
        ngrams = np.array([[*context, word] for word in vocabulary], np.uint64)
        probabilities = 10 ** model.log_probabilities(
            NgramEntries(ngrams, fetch_entries)
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-12)


def test_model_save_and_load_round_trip(spark, tmp_path):
    df = create_documents_df(spark, [(1, "a b a")])
    model_dir = os.path.relpath(tmp_path / "it's a model")
    katz.train_katz(df, folder=model_dir)
    assert (
        katz.score_documents(df, katz.KatzModel.load(spark, model_dir)).first().n_known
        == 4
    )


def test_good_turing_discounts_match_hand_computed_values():
    # With k = 2, the correction term (k + 1) * n_(k+1) / n_1 is 3 * 10 / 100.
    expected = [1, (2 * 30 / 100 - 0.3) / 0.7, (3 * 10 / (2 * 30) - 0.3) / 0.7, 1]
    assert katz.good_turing_discounts([0, 100, 30, 10]) == pytest.approx(expected)
    assert katz.good_turing_discounts([0, 0, 5, 5]) == [1, 1, 1, 1]


def test_empty_tables(spark):
    model = katz.train_katz(create_documents_df(spark, []))
    assert katz.score_documents(create_documents_df(spark, []), model).count() == 0
    scored_df = katz.score_documents(
        create_documents_df(spark, [(1, "two words")]), model
    )
    assert scored_df.collect() == [(1, 3, 0, 0.0, 0.0)]
