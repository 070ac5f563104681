import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issueclock.llm import quality
from issueclock.models.numerics import NotConvergedError
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    edge_case_rows,
    random_rows,
    random_text,
    sort_rows,
)

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def low_quality_rows():
    """Generate rows of synthetic prose corrupted in several ways."""
    rng = random.Random(2)
    corruptions = [
        lambda words: " ".join(
            word + rng.choice(["###", "$$$", "&&&"]) for word in words
        ),
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " | ".join(words),
        lambda words: " ".join(words[:2] * 40),
    ]
    return [
        (1_000 + i, corruptions[i % 4](random_text(rng, 80).split()), "web")
        for i in range(40)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é#", " ", "\r\n"]), max_size=40
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_signals_match_brute_force(texts):
    actual = quality._compute_signals(pa.array(texts)).to_pylist()
    assert [tuple(row[name] for name in BASE_SIGNALS) for row in actual] == list(
        map(brute_force.base_signals, texts)
    )


def test_filter_drops_low_quality_text_and_keeps_clean_prose(spark):
    clean_rows = random_rows(200)
    rows = edge_case_rows() + clean_rows + low_quality_rows()
    documents = make_corpus_df(spark, rows)
    scored_rows = quality.score_quality(documents).collect()
    assert sort_rows(
        (row.doc_id, *(row[name] for name in BASE_SIGNALS)) for row in scored_rows
    ) == sort_rows(
        (doc_id, *brute_force.base_signals(text)) for doc_id, text, _ in rows
    )
    for row in scored_rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    retained_ids = [row.doc_id for row in scored_rows if row.kept]
    assert {doc_id for doc_id in retained_ids if (doc_id or 0) >= 100} == {
        row[0] for row in clean_rows
    }

    filtered_df = quality.filter_by_quality(documents)
    assert filtered_df.columns == documents.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        (doc_id,) for doc_id in retained_ids
    )


def test_single_failed_rule_does_not_reject_documents_in_clean_corpus(spark):
    rows = random_rows(200)
    rows += [
        (1_000 + i, text.replace(".", ""), source)
        for i, (_, text, source) in enumerate(rows[:60])
    ]
    assert quality.filter_by_quality(make_corpus_df(spark, rows)).count() == len(rows)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    good_pass_rates = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    bad_reject_rates = np.array([0.9, 0.6, 0.8, 0.35, 0.7])
    is_good = rng.random((50_000, 1)) < 0.7
    draws = rng.random((50_000, 5))
    votes = np.where(
        np.where(is_good, draws < good_pass_rates, draws > bad_reject_rates), 1, -1
    )
    votes[rng.random(votes.shape) < 0.2] = 0
    model = quality.LabelModel.from_votes(
        quality.RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert abs(model.good_share - 0.7) < 0.02
    assert np.abs(model.passes_good - good_pass_rates).max() < 0.02
    assert np.abs(model.catches_bad - bad_reject_rates).max() < 0.03


def reference_posteriors(vote_matrix):
    """Compute posteriors with a per-document expectation-maximization loop and the library's priors."""
    posteriors = [float(-1 not in votes) for votes in vote_matrix]

    def estimate_vote_rate(rule, vote, weights, prior):
        weighted_votes = [
            (votes[rule], weight)
            for votes, weight in zip(vote_matrix, weights)
            if votes[rule]
        ]
        matching_weight = sum(
            weight for observed_vote, weight in weighted_votes if observed_vote == vote
        )
        return (matching_weight + 20 * prior) / (
            sum(weight for _, weight in weighted_votes) + 20
        )

    def compute_likelihood(votes, correct_vote, accuracies):
        return math.prod(
            a if v == correct_vote else 1 - a for v, a in zip(votes, accuracies) if v
        )

    for _ in range(200):
        rules, bad_posteriors = range(len(vote_matrix[0])), [
            1 - posterior for posterior in posteriors
        ]
        good_pass_rates = [
            estimate_vote_rate(rule, 1, posteriors, 0.98) for rule in rules
        ]
        bad_reject_rates = [
            max(
                estimate_vote_rate(rule, -1, bad_posteriors, 0.4),
                1 - good_pass_rates[rule],
            )
            for rule in rules
        ]
        good_prior = (sum(posteriors) + 20 * 0.8) / (len(posteriors) + 20)
        joint_good = [
            good_prior * compute_likelihood(votes, 1, good_pass_rates)
            for votes in vote_matrix
        ]
        joint_bad = [
            (1 - good_prior) * compute_likelihood(votes, -1, bad_reject_rates)
            for votes in vote_matrix
        ]
        posteriors = [a / (a + b) for a, b in zip(joint_good, joint_bad)]
    return posteriors


def test_posteriors_match_reference_implementation(spark):
    scored_df = quality.score_quality(
        make_corpus_df(spark, edge_case_rows() + random_rows(60) + low_quality_rows())
    )
    rows = scored_df.select(
        "quality", *(rule.vote() for rule in quality.RULES)
    ).collect()
    expected = reference_posteriors([row[1:] for row in rows])
    assert [row.quality for row in rows] == pytest.approx(expected, rel=1e-4)


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(quality, "MAX_ROUNDS", 2)
    votes = np.array([[1, 1], [1, -1], [-1, -1]])
    with pytest.raises(NotConvergedError):
        quality.LabelModel.from_votes(quality.RULES[:2], votes, np.array([50, 30, 20]))
