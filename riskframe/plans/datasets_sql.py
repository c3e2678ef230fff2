"""DuckDB reference queries for the dataset jobs."""

from riskframe.plans.shared_sql import AGE_BAND, SCORECARD

LABELLED_DATASET = f"""
WITH rounded AS (
    SELECT * REPLACE (
        CASE WHEN abs(credit_utilization) < 1e13 THEN round_even(credit_utilization * 100, 0) / 100
             ELSE credit_utilization END AS credit_utilization)
    FROM credit_profiles
), scored AS (
    SELECT *, {SCORECARD} + coalesce(score_offset, 0) AS total, CASE WHEN isfinite(total) THEN total END AS score
    FROM rounded
)
SELECT profile_id, credit_utilization, {AGE_BAND} AS age_group, score, (score > median(score) OVER ())::INT AS label
FROM scored"""

LABELS_BY_BRANCH_MEDIAN = f"""
SELECT *, median(score) OVER (PARTITION BY branch_id) AS branch_median, (score > branch_median)::INT AS label
FROM (SELECT profile_id, branch_id, {SCORECARD} + coalesce(score_offset, 0) AS score FROM credit_profiles)
WHERE branch_id IS NOT NULL AND isfinite(score)"""

EXPORTED_APPLICANTS = """
SELECT * REPLACE (nullif(employment_type, '') AS employment_type, nullif(age_group, '') AS age_group)
FROM applicants"""

NUMBERED_BAD_APPLICANTS = """
SELECT applicant_id, row_number() OVER (ORDER BY loan_amount NULLS FIRST, applicant_id) AS row_no,
    loan_amount, income, repayment_history
FROM applicants WHERE label = 0"""
