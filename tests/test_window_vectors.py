"""Test co-occurrence word vectors against brute-force counts and a dense SVD."""

import random
from collections import Counter

import numpy as np
import pytest

from issueclock.functions.text import tokenize
from issueclock.models import factorization
from issueclock.models.cooccurrence import train_cooccurrence_vectors
from issueclock.models.numerics import NotConvergedError
from issueclock.operators.splits import filter_created_before
from issueclock.plans import features
from issueclock.plans.inputs import TEST_FROM, training_issues
from issueclock.sources.word_vectors import read_word_vectors
from tests.support.builders import make_issue, make_issues_df
from tests.support.compare import collect_by_key


def assert_matches_cooccurrence_counts(
    actual, issues_df, window=5, width=50, min_count=5
):
    """Check counts and vectors, then return the vectors and PPMI matrix in vocabulary order."""
    token_rows = issues_df.select(
        tokenize("issue_title"), tokenize("issue_body")
    ).collect()
    documents = [tokens for row in token_rows for tokens in row]
    word_counts = Counter(token for tokens in documents for token in tokens)
    vocab = {
        w: n
        for n, w in enumerate(w for w in word_counts if word_counts[w] >= min_count)
    }
    counts = np.zeros((len(vocab), len(vocab)))
    for tokens in documents:
        for i, word in enumerate(tokens):
            for context_word in (
                tokens[max(i - window, 0) : i] + tokens[i + 1 : i + window + 1]
            ):
                if word in vocab and context_word in vocab:
                    counts[vocab[word], vocab[context_word]] += 1
    actual, pair_totals = collect_by_key(actual, "word"), counts.sum(axis=1)
    assert {word: tuple(row.values())[1:4] for word, row in actual.items()} == {
        w: (word_counts[w], pair_totals[n], np.count_nonzero(counts[n]))
        for w, n in vocab.items()
    }

    ppmi = np.log(
        (counts * counts.sum() / np.outer(pair_totals, pair_totals).clip(min=1)).clip(
            min=1
        )
    )
    vectors = np.array([actual[word]["vector"] for word in vocab])
    max_squared_norm = np.square(np.linalg.svd(ppmi, compute_uv=False)[:width]).sum()
    assert vectors.shape == (len(vocab), width)
    assert (
        0.95 * max_squared_norm
        <= np.square(vectors).sum()
        <= max_squared_norm * (1 + 1e-9)
    )
    basis = np.linalg.lstsq(ppmi, vectors, rcond=1e-10)[0]
    nonzero_dims = np.abs(vectors).sum(axis=0) > 0
    assert ppmi @ basis == pytest.approx(vectors, abs=1e-7)
    assert basis.T @ basis == pytest.approx(np.diag(nonzero_dims * 1.0), abs=1e-4)
    return vectors, ppmi


def test_saved_word_vectors_match_trained_vectors(spark, sample_dir, tmp_path):
    path = str(tmp_path / "words.parquet")
    vectors_df = features.window_word_vectors(spark, sample_dir, path=path)
    assert_matches_cooccurrence_counts(
        vectors_df, filter_created_before(training_issues(spark, sample_dir), TEST_FROM)
    )
    saved = collect_by_key(read_word_vectors(spark, path), "word")
    for word, row in collect_by_key(vectors_df, "word").items():
        assert saved.pop(word)["vector"] == pytest.approx(row["vector"], abs=1e-5)
    assert not saved


def test_blocked_factorization_is_exact_for_small_vocabulary(
    strained_spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(factorization, "BLOCK_NUMBERS", 150)
    issues_df = training_issues(strained_spark, hostile_dir)
    vectors_df = train_cooccurrence_vectors(issues_df, window=2, min_count=2)
    vectors, ppmi = assert_matches_cooccurrence_counts(
        vectors_df, issues_df, window=2, min_count=2
    )
    assert vectors @ vectors.T == pytest.approx(ppmi @ ppmi.T, abs=1e-7)


def test_distinguishes_words_by_context_window(spark, monkeypatch):
    # Every issue contains all four verbs, so issue-level co-occurrence cannot distinguish them.
    rng = random.Random(4)
    verb_contexts = {"fails": "db", "breaks": "db", "reads": "doc", "says": "doc"}

    def make_title():
        return " ".join(
            f"{context}{rng.randrange(6)} {verb} {context}{rng.randrange(6)}"
            for verb, context in rng.sample(list(verb_contexts.items()), 4)
        )

    issues_df = make_issues_df(
        spark, (make_issue(n, make_title(), 1) for n in range(300))
    )
    actual = collect_by_key(
        train_cooccurrence_vectors(issues_df, window=1, width=4), "word"
    )
    vectors = np.array([actual[verb]["vector"] for verb in verb_contexts])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert vectors @ vectors.T == pytest.approx(
        np.kron(np.eye(2), np.ones((2, 2))), abs=0.05
    )

    monkeypatch.setattr(factorization, "MAX_STEPS", 1)
    with pytest.raises(NotConvergedError):
        train_cooccurrence_vectors(issues_df, window=1, width=4)


@pytest.mark.parametrize("count", [0, 5])
def test_context_window_does_not_span_title_and_body(spark, count):
    issues_df = make_issues_df(
        spark, (make_issue(n, "Alone", 1, issue_body="too") for n in range(count))
    )
    expected = [(word, 5, 0, 0, [0.0, 0.0]) for word in ("alone", "too") if count]
    assert sorted(train_cooccurrence_vectors(issues_df, width=2).collect()) == expected
