"""Test pretrained word vectors, learned word vectors and the frozen encoder."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from issueclock.models.embeddings import RandomIndexingWordVectors, MeanWordVectors
from issueclock.models.stage import get_slot_names
from issueclock.plans import features, features_sql
from issueclock.plans.inputs import training_issues
from issueclock.plans.shared_sql import ISSUES_CTE
from issueclock.sources.word_vectors import NoUsableVectorsError, import_word_vectors
from tests.support.builders import make_issue, make_issues_df
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_sql,
)
from tests.support.transformer import TinyTransformer


def test_vectors_too_large_to_broadcast_are_joined(strained_spark, hostile_dir):
    vectorizer = MeanWordVectors(f"{hostile_dir}/word_vectors.parquet", max_broadcast=0)
    joined_df = vectorizer.issue_vectors(training_issues(strained_spark, hostile_dir))
    assert_matches_sql(joined_df, features_sql.MEAN_WORD_VECTORS, hostile_dir)


def test_reads_vectors_from_text_file(spark, tmp_path):
    file = tmp_path / "vectors.txt"
    file.write_text("5 2\nslow 1 2\ncrash 4.0 -1e0 \nshort 1\nbroken 1 x\nSlow 9 9\n\n")
    issues_df = make_issues_df(
        spark,
        [make_issue(1, "SLOW slow, crash short broken", 1), make_issue(2, None, 1)],
    )
    actual = collect_by_key(
        MeanWordVectors(str(file), width=2).issue_vectors(issues_df), "issue_id"
    )
    assert actual[1] == {
        "issue_id": 1,
        "token_count": 5,
        "known_tokens": 3,
        "vector": [2.0, 1.0],
    }
    assert actual[2] == {
        "issue_id": 2,
        "token_count": 0,
        "known_tokens": 0,
        "vector": [0.0, 0.0],
    }


def test_joined_and_broadcast_vectors_match_with_duplicate_issue_ids(spark, tmp_path):
    file = tmp_path / "vectors.txt"
    file.write_text("slow 1 2\ncrash 4 -1\n")
    titles = ["slow", "crash", "crash", None, "slow other crash"]
    issues_df = make_issues_df(spark, [make_issue(1, title, 1) for title in titles])
    joined_rows, broadcast_rows = (
        collect_records(
            MeanWordVectors(str(file), 2, max_broadcast)
            .issue_vectors(issues_df)
            .orderBy("vector")
        )
        for max_broadcast in (0, 100)
    )
    assert_same_rows(joined_rows, broadcast_rows)
    assert [row["token_count"] for row in joined_rows] == [0, 1, 3, 1, 1]


def test_imported_vectors_are_usable_only_with_matching_width(
    spark, sample_dir, tmp_path
):
    file = tmp_path / "vectors.txt"
    table_path = str(tmp_path / "vectors.parquet")
    file.write_text('3 1\nthe 0.5\n"Ü" -2\n7 3\nlong 1 2\nodd NaN\n')
    for _ in range(2):
        imported_df = import_word_vectors(spark, str(file), 1, table_path)
    assert dict(imported_df.collect()) == {"the": [0.5], '"Ü"': [-2.0], "7": [3.0]}
    rejected = "".join(part.read_text() for part in tmp_path.glob("*/_rejected/part-*"))
    assert sorted(rejected.splitlines()) == ["long 1 2", "odd NaN"]
    assert (
        len(
            features.pretrained_issue_vectors(spark, sample_dir, table_path, 1)
            .first()
            .vector
        )
        == 1
    )
    for path in (table_path, str(file)):
        with pytest.raises(NoUsableVectorsError, match="50 finite numbers"):
            features.pretrained_issue_vectors(spark, sample_dir, path)


def test_overwrites_only_previous_job_output(spark, hostile_dir, tmp_path):
    for num_terms in (3, 2):
        saved_df = features.tfidf_vocabulary(
            spark, hostile_dir, terms=num_terms, path=f"{tmp_path}/terms"
        )
    assert saved_df.count() == 2
    unrelated_dir = tmp_path / "other.parquet"
    unrelated_dir.mkdir()
    (unrelated_dir / "precious").touch()
    for job in (features.tfidf_vocabulary, features.learned_issue_vectors):
        with pytest.raises(AnalysisException):
            job(spark, hostile_dir, path=str(unrelated_dir))
    assert (unrelated_dir / "precious").exists()


def test_feature_vector_slots_have_unique_names(spark, sample_dir):
    names = get_slot_names(features.assemble_features(spark, sample_dir), "features")
    assert names[49:52] == ["text_49", "comment_count", "num_assignees"]
    assert len(set(names)) == 55


@pytest.mark.parametrize("width", [8, 100])
def test_same_topic_words_have_similar_vectors(spark, tmp_path, width):
    sample_words = random.Random(1).choices
    topics = [[f"{topic}{n}" for n in range(6)] for topic in ("disk", "font")]
    titles = [
        " ".join(sample_words(topics[n % 2], [4, 4, 4, 4, 1, 1], k=12))
        for n in range(600)
    ]
    issues_df = make_issues_df(
        spark, (make_issue(n, t, 1) for n, t in enumerate([*titles, "rare " * 4]))
    )
    path = str(tmp_path / "words.parquet")
    RandomIndexingWordVectors(path).fit(issues_df.limit(50))
    RandomIndexingWordVectors(path, width).fit(issues_df)

    saved = {
        row.word: np.array(row.vector) for row in spark.read.parquet(path).collect()
    }
    assert set(saved) == {*topics[0], *topics[1]}
    normalized = {
        word: vector / np.linalg.norm(vector) for word, vector in saved.items()
    }
    for word in ("disk1", "disk5"):
        assert (
            normalized[word] @ normalized["disk0"]
            > normalized[word] @ normalized["font0"]
        )


def test_learned_vectors_generalize_to_held_out_issues(spark, large_sample_dir):
    query = f"""
        WITH {ISSUES_CTE}
        SELECT issue_id, tokens, hours, created < TIMESTAMP '2023-10-01' AS is_early FROM issues
    """
    issues = run_sql(query, large_sample_dir)[1]
    token_counts = Counter(
        token for row in issues if row["is_early"] for token in row["tokens"]
    )
    actual = collect_by_key(
        features.learned_issue_vectors(spark, large_sample_dir), "issue_id"
    )
    for row in issues:
        expected_known_tokens = sum(token_counts[token] >= 5 for token in row["tokens"])
        assert actual[row["issue_id"]]["known_tokens"] == expected_known_tokens

    def build_regression_data(is_train):
        rows = [
            row
            for row in issues
            if row["is_early"] == is_train and row["hours"] is not None
        ]
        design_matrix = np.array(
            [[1, *actual[row["issue_id"]]["vector"]] for row in rows]
        )
        return design_matrix, np.log1p([row["hours"] for row in rows])

    (x_train, y_train), (x_test, y_test) = build_regression_data(
        True
    ), build_regression_data(False)
    assert x_train.shape[1] == 51
    errors = y_test - x_test @ np.linalg.lstsq(x_train, y_train)[0]
    assert np.mean(errors**2) < 0.9 * np.var(y_test)


def test_empty_training_set_produces_zero_vectors(spark):
    vectorizer = RandomIndexingWordVectors().fit(make_issues_df(spark, []))
    assert (
        vectorizer.issue_vectors(make_issues_df(spark, [make_issue(1, "a", 1)]))
        .first()
        .vector
        == [0] * 50
    )


@pytest.fixture
def transformer(tmp_path):
    return TinyTransformer(tmp_path, ["slow", "größe"], width=6)


def test_every_issue_has_cls_embedding(spark, hostile_dir, encoder_dir):
    actual = collect_by_key(
        features.cls_embeddings(spark, hostile_dir, encoder_dir), "issue_id"
    )
    vectors = np.array([row["embedding"] for row in actual.values()])
    assert vectors.shape == (training_issues(spark, hostile_dir).count(), 768)
    assert np.isfinite(vectors).all() and vectors.any()
