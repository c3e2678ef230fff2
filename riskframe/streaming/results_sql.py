"""Expected streaming results after all input is processed, as DuckDB SQL over the full tables."""

from riskframe.plans.shared_sql import (
    ALL_FINITE,
    CONFUSION_AGGS,
    VALIDATED_LINES,
    CURRENT_APPLICATIONS,
    UNPIVOT_NUMERIC,
    LATEST_MODEL,
    VALID_PREDICTIONS,
    REVISIONS,
    WEIGHTED_METRICS,
    scored,
)

FILE_LINE_COUNTS = f"""
SELECT file_name,
    count(*) FILTER (status = 'skipped') AS n_skipped, count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (status = 'bad_number') AS n_bad_number, count(*) FILTER (status = 'ok') AS n_ok
FROM {VALIDATED_LINES} GROUP BY file_name"""

REVISION_SCORES = f"""
SELECT application_id, revision, model_id, prob_good, prediction
FROM {scored(f"{REVISIONS}, {LATEST_MODEL}")} WHERE {ALL_FINITE}"""

BRANCH_TOTALS = f"""
SELECT branch_id, count(*) FILTER (prediction = 1) AS n_approved, count(*) FILTER (prediction = 0) AS n_declined,
    count(*) FILTER (prediction IS NULL) AS n_unscorable,
    coalesce(sum(loan_amount) FILTER (prediction = 1), 0)::BIGINT AS approved_amount
FROM {scored(f"{CURRENT_APPLICATIONS}, {LATEST_MODEL}")} WHERE branch_id IS NOT NULL GROUP BY branch_id"""

LABELLED_PREDICTIONS = f"""
SELECT outcome_id, revision, application_id, label, prob_good, prediction
FROM (SELECT DISTINCT * FROM loan_outcomes WHERE label IN (0, 1)) JOIN ({REVISION_SCORES}) USING (application_id)"""

DAILY_PROFILE = f"""
SELECT coalesce(submitted_at, received_at)::DATE AS event_day, column_name, count(*) AS n_rows,
    count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS n_late,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing, avg(value) FILTER (isfinite(value)) AS mean,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM (SELECT submitted_at, received_at, {UNPIVOT_NUMERIC} FROM {REVISIONS}) GROUP BY 1, 2"""

WEEKLY_METRICS = f"""
SELECT scorer, date_trunc('week', scored_at)::DATE AS week_start, {CONFUSION_AGGS}, {WEIGHTED_METRICS}
FROM {VALID_PREDICTIONS} GROUP BY 1, 2"""
