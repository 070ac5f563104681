"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from issueclock.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    live,
    live_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    training,
    training_sql,
)
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    loading.load_star_schema: loading_sql.STAR_SCHEMA_COUNTS,
    loading.load_wide_fact: loading_sql.WIDE_FACT_ROWS,
    loading.load_narrow_fact: loading_sql.NARROW_FACT_ROWS,
    loading.append_new_events: loading_sql.EVENTS_AFTER_APPEND,
    loading.rebuild_wide_fact: loading_sql.REBUILT_FACT_TOTALS,
    loading.load_archive_range: loading_sql.FIRST_DELIVERIES_IN_RANGE,
    loading.quarantine_archive_lines: loading_sql.QUARANTINED_LINES,
    loading.upsert_dim_repo: loading_sql.MERGED_REPOS,
    loading.upsert_dim_org: loading_sql.MERGED_ORGS,
    loading.upsert_dim_user: loading_sql.MERGED_USERS,
    loading.extend_dim_issue: loading_sql.EXTENDED_ISSUES,
    loading.archive_event_profile: loading_sql.EVENT_PROFILE,
    loading.archive_hour_coverage: loading_sql.HOUR_COVERAGE,
    loading.redelivered_events: loading_sql.REDELIVERIES,
    maintenance.create_warehouse_tables: maintenance_sql.CREATED_TABLE_COUNTS,
    maintenance.dedup_stored_fact: maintenance_sql.DEDUPLICATED_EVENTS,
    maintenance.fact_size_gb: maintenance_sql.FACT_SIZE,
    maintenance.dim_repo_size_gb: maintenance_sql.DIM_REPO_SIZE,
    maintenance.storage_by_partition: maintenance_sql.SIZE_BY_PARTITION,
    reports.org_resolution_report: reports_sql.ORG_RESOLUTION,
    reports.enriched_events: reports_sql.ENRICHED_EVENTS,
    reports.orphan_keys: reports_sql.ORPHAN_KEYS,
    reports.fact_quality_report: reports_sql.FACT_QUALITY_VIOLATIONS,
    reports.event_labels: reports_sql.EVENT_LABELS,
    reports.milestone_progress: reports_sql.MILESTONE_PROGRESS,
    reports.latest_issue_state: reports_sql.LATEST_STATES,
    reports.issue_state_as_of: reports_sql.STATES_AT_MONTH_STARTS,
    reports.resolution_times: reports_sql.RESOLUTION_TIMES,
    reports.issue_state_spans: reports_sql.STATE_SPANS,
    reports.snapshot_drift: reports_sql.SNAPSHOT_DRIFT,
    reports.repo_resolution_stats: reports_sql.REPO_RESOLUTION,
    reports.repo_daily_backlog: reports_sql.DAILY_BACKLOG,
    reports.reopen_report: reports_sql.REOPEN_RATES,
    reports.top_closers: reports_sql.TOP_CLOSERS,
    reports.oldest_open_issues: reports_sql.OLDEST_OPEN_ISSUES,
    reports.resolution_survival: reports_sql.SURVIVAL_CURVES,
    reports.resolution_by_feature: reports_sql.RESOLUTION_BY_FEATURE,
    reports.resolution_by_label: reports_sql.RESOLUTION_BY_LABEL,
    features.extract_issue_dataset: features_sql.ISSUE_DATASET,
    features.engineered_features: features_sql.ENGINEERED_FEATURES,
    features.repo_history_features: features_sql.REPO_HISTORY,
    features.tfidf_vocabulary: features_sql.TFIDF_VOCABULARY,
    features.tfidf_vectors: features_sql.TFIDF_WEIGHTS,
    features.pretrained_issue_vectors: features_sql.MEAN_WORD_VECTORS,
    features.impute_features: features_sql.IMPUTED_FEATURES,
    features.standardize_features: features_sql.Z_SCORES,
    features.one_hot_association: features_sql.ONE_HOT_ASSOCIATION,
    features.assemble_features: features_sql.FEATURE_VECTORS,
    features.split_by_repo: features_sql.REPO_SPLITS,
    features.split_by_time: features_sql.TIME_SPLITS,
    training.linear_baseline: training_sql.SINGLE_FEATURE_LINES,
    training.repo_median_baseline: training_sql.REPO_MEDIAN_PREDICTIONS,
    evaluation.mae_by_config: evaluation_sql.MAE_BY_CONFIG,
    evaluation.macro_f1_by_config: evaluation_sql.MACRO_F1_BY_CONFIG,
    evaluation.confusion_by_config: evaluation_sql.CONFUSION_BY_CONFIG,
    evaluation.concordance_by_config: evaluation_sql.CONCORDANCE_BY_CONFIG,
    evaluation.best_configs: evaluation_sql.BEST_CONFIGS,
    evaluation.gain_over_baseline: evaluation_sql.GAIN_OVER_BASELINE,
    evaluation.repo_error_report: evaluation_sql.ERROR_BY_REPO,
    live.stream_ingest: live_sql.INGESTED_EVENTS,
    live.stream_dedup: live_sql.DISTINCT_EVENTS,
    live.stream_issue_state: live_sql.ISSUE_STATES,
    live.stream_hourly_activity: live_sql.HOURLY_ACTIVITY,
    live.stream_org_backlog: live_sql.ORG_BACKLOG,
    live.stream_star_schema: live_sql.WAREHOUSE_KEYS,
    features.build_training_issues: features_sql.TRAINING_TABLE,
    features.ordered_target_encoding: features_sql.ORDERED_TARGET_STATISTICS,
    features.split_by_linked_repos: features_sql.LINKED_REPO_SPLITS,
    evaluation.error_difference_intervals: evaluation_sql.ERROR_DIFFERENCE_INTERVALS,
    evaluation.f1_difference_intervals: evaluation_sql.F1_DIFFERENCE_INTERVALS,
    evaluation.prediction_intervals: evaluation_sql.PREDICTION_INTERVALS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained_spark, sample_dir, hostile_dir, empty_dir):
    """Run the selected comparisons concurrently, since jobs on small tables are mostly idle."""
    setups = {
        "sample": (spark, sample_dir),
        "hostile": (strained_spark, hostile_dir),
        "empty": (spark, empty_dir),
    }

    def compare(job, tables):
        session, data_dir = setups[tables]
        assert_matches_sql(job(session, data_dir), STATEMENTS[job], data_dir)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
