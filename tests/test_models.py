"""Test held-out model accuracy and invariance to inputs that must not affect training."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, lower, when

from issueclock.models import learners
from issueclock.models.learners import BoostingParams, fit_boosted, predict_resolution
from issueclock.models.runs import UnreadableModelError
from issueclock.models.tfidf import TfIdf
from issueclock.operators.splits import split_temporal_holdout, filter_resolved
from issueclock.plans import training
from issueclock.plans.inputs import (
    TEST_FROM,
    load_pretrained_word_vectors,
    training_issues,
)
from issueclock.plans.shared_sql import (
    ARCHIVE_CTES,
    FACT_CTES,
    ISSUES_CTE,
    hours_between,
    json_text,
)
from tests.support import scores
from tests.support.builders import make_issue, make_issues_df
from tests.support.compare import assert_matches_sql, collect_by_key, run_sql

FAST_BOOSTING = BoostingParams(max_depth=3, trees=2, min_leaf_rows=1)

TEST_ISSUES_SQL = f"""
    WITH {ISSUES_CTE}
    SELECT issue_id, hours AS actual_hours FROM issues WHERE created >= TIMESTAMP '2023-10-01'
"""
OUTCOMES_SQL = f"""
    WITH {FACT_CTES}
    SELECT issue_id, coalesce(issue_state = 'open', false) AS is_open, hours AS actual_hours
    FROM latest WHERE issue_id IN (SELECT issue_id FROM openings)
"""
TRAINING_MEDIAN_SQL = f"""
    WITH {ISSUES_CTE} SELECT median(hours) AS hours FROM issues WHERE closed < TIMESTAMP '2023-10-01'
"""


@pytest.mark.parametrize(
    "job",
    [
        training.tfidf_boosted_hours,
        training.raw_text_hours,
        training.word_vector_boosted_hours,
        training.all_fields_boosted_hours,
    ],
)
def test_regressors_beat_median_baseline_on_holdout(
    spark, large_sample_dir, warehouse, job
):
    predictions = job(spark, large_sample_dir, warehouse=warehouse)
    assert_beats_median_baseline(predictions, large_sample_dir, warehouse)


def assert_beats_median_baseline(predictions, data_dir, warehouse):
    assert_matches_sql(
        predictions.select("issue_id", "actual_hours"), TEST_ISSUES_SQL, data_dir
    )
    scored = predictions.toPandas()
    scores.assert_valid_hours(scored)
    assert scores.rank_correlation(scored) > 0.5

    median = run_sql(TRAINING_MEDIAN_SQL, data_dir)[1][0]["hours"]
    mae, _ = scores.error_and_f1(scored)
    baseline_mae = (scored.actual_hours - median).abs().mean()
    assert mae < 0.9 * baseline_mae
    report = scores.run_report(warehouse)
    assert (report["mae"], report["median_mae"]) == pytest.approx((mae, baseline_mae))


@pytest.mark.parametrize(
    "job", [training.boosted_classes, training.fusion_network_classes]
)
def test_classifiers_discriminate_classes_on_holdout(spark, sample_dir, warehouse, job):
    assert_discriminates_classes(
        job(spark, sample_dir, warehouse=warehouse), sample_dir, warehouse
    )


def assert_discriminates_classes(predictions, data_dir, warehouse):
    scored = predictions.toPandas()
    assert len(scored) == len(run_sql(TEST_ISSUES_SQL, data_dir)[1])
    assert set(scored.predicted_class) == {0, 1, 2}
    labeled = scored.dropna(subset="actual_class")
    f1 = scores.macro_f1(labeled.actual_class, labeled.predicted_class)
    assert f1 > 0.45
    assert scores.run_report(warehouse)["macro_f1"] == pytest.approx(f1)
    if "probabilities" in scored:
        probabilities = np.stack(scored.probabilities)
        assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
        assert (probabilities.argmax(axis=1) == scored.predicted_class).all()


def test_text_importance_exceeds_tabular_importance(spark, sample_dir):
    rows = collect_by_key(training.feature_importance(spark, sample_dir), "feature")
    assert len(rows) == 57
    assert min(row["importance"] for row in rows.values()) >= 0
    text = rows["text_0"]["group_importance"]
    tabular = rows["is_bot"]["group_importance"]
    assert text > tabular and text + tabular == pytest.approx(1)


def test_only_predictive_feature_has_nonzero_importance(spark, hostile_dir):
    rows = [
        make_issue(n, "crash", 500 if n % 2 else 1, num_assignees=n % 2)
        for n in range(20)
    ]
    train = filter_resolved(make_issues_df(spark, rows))
    model = fit_boosted(train, load_pretrained_word_vectors(hostile_dir), FAST_BOOSTING)
    used_features = (
        learners.feature_importance(model, train).where("importance > 0").collect()
    )
    assert list(map(tuple, used_features)) == [("num_assignees", "tabular", 1, 1)]


def test_variant_matches_model_fitted_without_excluded_features(spark, hostile_dir):
    train = filter_resolved(training_issues(spark, hostile_dir))
    encoder = TfIdf().fit(train)
    variant = learners.ModelVariant(FAST_BOOSTING, ("num_assignees", "text_chars"))
    variant_model = learners.fit_boosted_variants(
        encoder.transform(train), {"lean": variant}
    )["lean"]
    standalone_model = fit_boosted(
        train,
        encoder,
        FAST_BOOSTING,
        ("comment_count", "label_count", "weekday_opened"),
    )
    assert collect_by_key(
        predict_resolution(variant_model, encoder.transform(train), "issue_id"),
        "issue_id",
    ) == collect_by_key(
        predict_resolution(standalone_model, train, "issue_id"), "issue_id"
    )


def test_fit_ignores_row_order_letter_case_and_holdout_data(spark, hostile_dir):
    issues = training_issues(spark, hostile_dir)
    is_holdout = col("issue_created_at") >= TEST_FROM
    perturbed_issues = issues.repartition(5).withColumns(
        {
            "issue_title": when(is_holdout, "other words").otherwise(
                lower("issue_title")
            ),
            "issue_closed_at": when(~is_holdout, col("issue_closed_at")),
        }
    )
    original_predictions, perturbed_predictions = (
        collect_by_key(predict_resolution(model, issues, "issue_id"), "issue_id")
        for df in (issues, perturbed_issues)
        for model in [
            fit_boosted(
                split_temporal_holdout(df, TEST_FROM)[0], TfIdf(), FAST_BOOSTING
            )
        ]
    )
    assert original_predictions == perturbed_predictions
    assert len({row["predicted_hours"] for row in original_predictions.values()}) > 1


@pytest.mark.parametrize("kind", ["raw text", "classes", "network", "linear"])
def test_reloaded_model_matches_fitted_model_on_edge_cases(
    spark, hostile_dir, tmp_path, kind
):
    train, holdout = split_temporal_holdout(
        training_issues(spark, hostile_dir), TEST_FROM
    )
    word_vectors = load_pretrained_word_vectors(hostile_dir)
    output_col, fit = {
        "raw text": (
            "predicted_hours",
            lambda: learners.fit_raw_text(train, FAST_BOOSTING),
        ),
        "classes": (
            "predicted_class",
            lambda: learners.fit_boosted_classes(train, word_vectors, FAST_BOOSTING),
        ),
        "network": (
            "probabilities",
            lambda: learners.fit_fusion_network(train, word_vectors, (3,), 2),
        ),
        "linear": ("predicted_hours", lambda: learners.fit_baseline(train)),
    }[kind]
    model = fit()
    model.save(str(tmp_path / "model"))
    expected, actual = (
        collect_by_key(
            pipeline.transform(holdout.drop("issue_closed_at")).select(
                "issue_id", output_col
            ),
            "issue_id",
        )
        for pipeline in (model, PipelineModel.load(str(tmp_path / "model")))
    )
    assert expected == actual and len(expected) == holdout.count()
    assert all(np.isfinite(row[output_col]).all() for row in expected.values())


@pytest.mark.parametrize(
    ("durations", "classes"), [([30, 30], {1}), ([1, 500], {0, 2})]
)
def test_only_classes_seen_in_training_are_predicted(spark, durations, classes):
    rows = [make_issue(n, f"word{n % 2}", durations[n % 2]) for n in range(10)]
    train = filter_resolved(make_issues_df(spark, rows))
    model = learners.fit_boosted_classes(train, TfIdf(), FAST_BOOSTING)
    assert {row.predicted_class for row in model.transform(train).collect()} == classes


def test_rare_word_or_label_affects_prediction(spark):
    labels = [{"name": f"common{n}"} for n in range(100)]
    rows = [make_issue(n, "crash quick", 1, labels=labels) for n in range(8)]
    rows += [make_issue(8, "crash segvs", 900, labels=labels)]
    rows += [make_issue(9, "crash quick", 300, labels=[*labels, {"name": "rare"}])]
    train = filter_resolved(make_issues_df(spark, rows))
    model = learners.fit_raw_text(train, FAST_BOOSTING, terms=1)
    predictions = dict(predict_resolution(model, train, "issue_id").collect())
    assert [predictions[n] for n in (0, 8, 9)] == pytest.approx([1, 900, 300])


def test_training_partition_count_depends_only_on_data(spark, hostile_dir, monkeypatch):
    monkeypatch.setattr(learners, "MIN_CELLS_PER_TASK", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    issues = learners.FeatureAssembler(vectors=()).transform(
        training_issues(spark, hostile_dir)
    )
    assert (
        learners.prepare_training_rows(issues, lit(0)).rdd.getNumPartitions()
        == learners.SMALL_DATA_PARTITIONS
    )


def test_scoring_reuses_saved_model_without_duplicating_issues(
    spark, sample_dir, warehouse, tmp_path
):
    initial_scores = collect_by_key(
        training.score_with_saved_model(spark, sample_dir, warehouse=warehouse),
        "issue_id",
    )
    model_dir = scores.run_folder(warehouse) / "model"
    mtimes_before = {file: file.stat().st_mtime_ns for file in model_dir.rglob("*")}
    rescored_df = training.score_with_saved_model(
        spark, sample_dir, str(model_dir), warehouse=warehouse
    )
    assert collect_by_key(rescored_df, "issue_id") == initial_scores
    assert {
        file: file.stat().st_mtime_ns for file in model_dir.rglob("*")
    } == mtimes_before
    assert_matches_sql(rescored_df.drop("predicted_hours"), OUTCOMES_SQL, sample_dir)
    assert scores.rank_correlation(rescored_df.toPandas()) > 0.5

    (tmp_path / "damaged" / "metadata").mkdir(parents=True)
    for name in ("absent", "damaged"):
        with pytest.raises(UnreadableModelError):
            training.score_with_saved_model(spark, sample_dir, str(tmp_path / name))


def test_fits_single_issue_without_text_and_predicts_null_without_training_data(spark):
    single_issue_df = filter_resolved(make_issues_df(spark, [make_issue(1, None, 5)]))
    for train, expected in (
        (single_issue_df, 5),
        (single_issue_df.where("false"), None),
    ):
        model = learners.fit_raw_text(train, FAST_BOOSTING)
        assert predict_resolution(model, single_issue_df).first()[0] == pytest.approx(
            expected
        )


def test_warehouse_to_predictions_end_to_end(spark, sample_dir, warehouse):
    predictions = training.train_and_score_issues(spark, sample_dir, warehouse)
    assert_matches_sql(predictions.drop("predicted_hours"), OUTCOMES_SQL, sample_dir)
    scored = predictions.toPandas()
    scores.assert_valid_hours(scored)
    baseline_mae = (scored.actual_hours - scored.actual_hours.median()).abs().mean()
    assert scores.error_and_f1(scored)[0] < 0.95 * baseline_mae
    assert (scores.run_folder(warehouse) / "model").is_dir()


def test_archive_to_predictions_end_to_end(spark, large_sample_dir, warehouse):
    predictions = training.archive_to_predictions(
        spark, large_sample_dir, warehouse=warehouse
    )
    outcomes_sql = f"""
        WITH {ARCHIVE_CTES}, timed AS (
            SELECT *, {hours_between("issue_created_at", "issue_closed_at")} AS span,
                if({json_text("payload.issue.state")} = 'closed' AND span >= 0, span, NULL) AS hours
            FROM kept
        )
        SELECT issue_id,
            min(created_at) FILTER (action = 'opened') >= TIMESTAMP '2024-12-22' AS is_test,
            last(hours ORDER BY created_at, event_id) AS actual_hours
        FROM timed GROUP BY issue_id HAVING is_test IS NOT NULL
    """
    assert_matches_sql(
        predictions.drop("predicted_hours"), outcomes_sql, large_sample_dir
    )
    scored = predictions.toPandas()
    scores.assert_valid_hours(scored)
    test = scored[scored.is_test]
    median = scored[~scored.is_test].actual_hours.median()
    mae = scores.error_and_f1(test)[0]
    baseline_mae = (test.actual_hours - median).abs().mean()
    assert mae < 0.95 * baseline_mae
    report = scores.run_report(warehouse)
    assert (report["mae"], report["median_mae"]) == pytest.approx((mae, baseline_mae))
