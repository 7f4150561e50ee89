"""Tests for the distributed Katz backoff model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from cupel.llm import katz, katz_scoring, katz_training, parcels
from cupel.llm.katz import KatzModel
from cupel.llm.queries import document_likelihoods, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, words_of
from tests.support import sort_nulls_first

END_TOKEN = " "


class ReferenceKatzModel:
    def __init__(self, texts, order, limit=5):
        self.order = order
        self.following = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.following[ngram[start:-1]][ngram[-1]] += 1
        counts_of_counts = defaultdict(Counter)
        for context, counts in self.following.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = {}
        for context_len, n in counts_of_counts.items():
            correction = (limit + 1) * n[limit + 1] / n[1] if n[1] else 1
            for r in (r for r in range(1, limit + 1) if n[r] and correction < 1):
                if (
                    0
                    < (
                        discount := ((r + 1) * n[r + 1] / (r * n[r]) - correction)
                        / (1 - correction)
                    )
                    < 1
                ):
                    self.discounts[context_len, r] = discount
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def grams(self, text):
        tokens = [*[END_TOKEN] * (self.order - 1), *words_of(text), END_TOKEN]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def seen(self, context):
        counts = self.following.get(context, Counter())
        discounted_counts = {
            word: count * self.discounts.get((len(context), count), 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def backoff(self, context):
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id, text):
        unigram_counts = self.following[()]
        ngrams = self.grams(text)
        counts = [unigram_counts[ngram[-1]] for ngram in ngrams]
        total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        base_score = sum(math.log10((count + 0.5) / total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return doc_id, len(ngrams), sum(map(bool, counts)), base_score, score


def assert_scores_match(reference_model, scored_df, rows):
    actual = sort_nulls_first(
        map(
            tuple,
            scored_df.select(
                "doc_id", "n_tokens", "n_known", "base_score", "score"
            ).collect(),
        )
    )
    expected = sort_nulls_first(reference_model.row(*row) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-8) for row in expected
    ]


def make_synthetic_rows(num_rows, vocab_size):
    rng = random.Random(num_rows)
    return [
        (doc_id, " ".join(random_words(rng, rng.randrange(60), vocab_size)))
        for doc_id in range(num_rows)
    ]


@pytest.mark.parametrize(
    ("order", "broadcast", "waves", "fan_out"),
    [(1, 50, 1, 9), (2, 1 << 20, 1, 2), (4, 30, 2, 9)],
)
def test_scores_match_reference_model(
    spark, workspace, monkeypatch, order, broadcast, waves, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(katz_training, "MAX_BROADCAST_ENTRIES", broadcast)
    rows = make_synthetic_rows(400, 3_000) + [
        (400 + i, "w1 w2 w1 w2 w3") for i in range(200)
    ]
    training_rows = rows[100:] + EDGE_CASE_ROWS[:5]
    scoring_rows = rows + EDGE_CASE_ROWS
    model = KatzModel.fit(
        documents(spark, training_rows), workspace, order=order, waves=waves
    )
    reference_model = ReferenceKatzModel([text for _, text in training_rows], order)
    assert reference_model.discounts
    assert_scores_match(
        reference_model, model.score(documents(spark, scoring_rows)), scoring_rows
    )


def test_broadcasts_ngrams_that_are_hot_only_in_scoring_data(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(katz, "_HOT_TOKENS", 40)
    monkeypatch.setattr(katz_scoring, "_DRAW", 2)
    training_rows = make_synthetic_rows(100, 300)
    rows = training_rows + [(100 + i, f"w{i} unseen w1 w7 w2") for i in range(200)]
    model = KatzModel.fit(documents(spark, training_rows), workspace, waves=1)
    docs = documents(spark, rows)
    texts_df = docs.selectExpr("doc_id AS doc", "text")
    for before, after in zip(
        model.levels,
        katz.add_hot_ngrams(texts_df, model.common, model.levels, 40, workspace),
    ):
        assert len(after.level.value.frequent) > len(before.level.value.frequent)
    assert_scores_match(
        ReferenceKatzModel([text for _, text in training_rows], 3),
        model.score(docs),
        rows,
    )


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceKatzModel(
        [text for _, text in make_synthetic_rows(150, 400)] + ["always the same"] * 9, 3
    )
    vocabulary = [*reference_model.following[()], "unknown"]
    for context in [
        *list(reference_model.following)[::20],
        ("always", "the"),
        ("never", "w1"),
        ("w1", "never"),
    ]:
        assert sum(
            reference_model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_saved_model_loads_without_catalog_entries(spark, workspace):
    rows = make_synthetic_rows(50, 100)
    KatzModel.fit(documents(spark, rows), workspace, order=2, waves=1)
    spark.sql(f"DROP DATABASE {workspace.name} CASCADE")
    scored_df = KatzModel.open(workspace).score(documents(spark, rows))
    assert_scores_match(
        ReferenceKatzModel([text for _, text in rows], 2), scored_df, rows
    )


def test_handles_empty_input(spark, workspace):
    model = KatzModel.fit(documents(spark, []), workspace, order=2, waves=1)
    assert model.score(documents(spark, [])).isEmpty()
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )


def test_report_trains_on_four_of_five_folds(spark, odd_corpus):
    rows = [
        (row.doc_id, row.text)
        for row in read_table(spark, odd_corpus, "documents").collect()
    ]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    report_df = document_likelihoods(spark, odd_corpus)
    assert_scores_match(reference_model, report_df, rows)
    assert {
        row.doc_id for row in report_df.filter("held_out").collect()
    } == held_out_ids
    assert {row.train_tokens for row in report_df.collect()} == {
        reference_model.following[()].total()
    }
