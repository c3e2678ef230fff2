"""Tests that each job with a reference SQL query returns the same rows as that query in DuckDB."""

import pytest

from riskframe.plans import (
    datasets,
    datasets_sql,
    diagnostics,
    diagnostics_sql,
    handover,
    handover_sql,
    intake,
    intake_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    scorer_reports,
    scorer_reports_sql,
    scoring,
    scoring_sql,
    upkeep,
    upkeep_sql,
)
from riskframe.streaming import decisions, loading, monitoring, results_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    datasets.build_labelled_dataset: datasets_sql.LABELLED_DATASET,
    datasets.median_label_by_branch: datasets_sql.LABELS_BY_BRANCH_MEDIAN,
    datasets.export_applicants_csv: datasets_sql.EXPORTED_APPLICANTS,
    datasets.sorted_class_extract: datasets_sql.NUMBERED_BAD_APPLICANTS,
    intake.load_applicant_files: intake_sql.LOADED_LINES,
    intake.infer_file_schemas: intake_sql.FILE_SCHEMAS,
    intake.validate_applications: intake_sql.APPLICATION_PROBLEMS,
    profiles.profile_applicants: profiles_sql.APPLICANT_PROFILE,
    profiles.table_shape: profiles_sql.TABLE_SHAPE,
    profiles.preview_applicants: profiles_sql.FIRST_APPLICANTS,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    profiles.good_rate_by_segment: profiles_sql.GOOD_RATE_BY_SEGMENT,
    profiles.describe_by_class: profiles_sql.STATISTICS_BY_CLASS,
    profiles.feature_drift: profiles_sql.FEATURE_DRIFT,
    profiles.feature_correlations: profiles_sql.FEATURE_CORRELATIONS,
    profiles.vintage_bad_rates: profiles_sql.VINTAGE_BAD_RATES,
    handover.export_portable_models: handover_sql.ALL_MODEL_SCORES,
    preparation.split_and_folds: preparation_sql.SPLIT_AND_FOLDS,
    preparation.category_codes: preparation_sql.CATEGORY_CODES,
    preparation.assemble_features: preparation_sql.RAW_FEATURES,
    preparation.prepare_features: preparation_sql.SCALED_FEATURES,
    diagnostics.scorecard_quality: diagnostics_sql.SCORECARD_QUALITY,
    scoring.score_with_saved_model: scoring_sql.LATEST_MODEL_SCORES,
    scoring.score_with_model_in_force: scoring_sql.POINT_IN_TIME_SCORES,
    scoring.decline_reasons: scoring_sql.DECLINE_REASONS,
    scoring.feature_importance: scoring_sql.FEATURE_IMPORTANCE,
    scoring.backtest_saved_models: scoring_sql.BACKTEST,
    scorer_reports.publish_evaluation_report: scorer_reports_sql.REPORT_SUMMARY,
    scorer_reports.confusion_counts: scorer_reports_sql.CONFUSION_COUNTS,
    scorer_reports.confusion_matrix: scorer_reports_sql.CONFUSION_MATRIX,
    scorer_reports.per_class_metrics: scorer_reports_sql.PER_CLASS_METRICS,
    scorer_reports.threshold_sweep: scorer_reports_sql.THRESHOLD_SWEEP,
    scorer_reports.roc_curve: scorer_reports_sql.ROC_POINTS,
    scorer_reports.best_cutoff: scorer_reports_sql.BEST_CUTOFFS,
    scorer_reports.exact_auc_graded: scorer_reports_sql.GRADED_AUC,
    scorer_reports.auc_by_branch: scorer_reports_sql.AUC_BY_BRANCH,
    scorer_reports.quality_by_segment: scorer_reports_sql.QUALITY_BY_SEGMENT,
    scorer_reports.monthly_quality: scorer_reports_sql.MONTHLY_QUALITY,
    scorer_reports.probability_histogram: scorer_reports_sql.PROBABILITY_HISTOGRAMS,
    scorer_reports.calibration_table: scorer_reports_sql.CALIBRATION_TABLE,
    scorer_reports.score_deciles: scorer_reports_sql.SCORE_DECILES,
    scorer_reports.scorer_disagreement: scorer_reports_sql.SCORER_DISAGREEMENT,
    upkeep.upsert_decisions: upkeep_sql.CURRENT_DECISIONS,
    upkeep.merge_outcomes: upkeep_sql.LABELLED_APPLICATIONS,
    loading.stream_load_files: results_sql.FILE_LINE_COUNTS,
    decisions.stream_score_applications: results_sql.REVISION_SCORES,
    decisions.stream_branch_approvals: results_sql.BRANCH_TOTALS,
    decisions.stream_join_outcomes: results_sql.LABELLED_PREDICTIONS,
    monitoring.stream_daily_profile: results_sql.DAILY_PROFILE,
    monitoring.stream_class_metrics: results_sql.WEEKLY_METRICS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
