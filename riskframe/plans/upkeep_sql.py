"""DuckDB SQL queries for the final state of the incrementally updated tables."""

from riskframe.plans.shared_sql import (
    ALL_FINITE,
    CURRENT_APPLICATIONS,
    LATEST_OUTCOMES,
    LATEST_MODEL,
    NUMERIC_COLUMNS_SQL,
    scored,
)

CURRENT_DECISIONS = f"""
SELECT application_id, revision, CASE WHEN {ALL_FINITE} THEN 'scored' ELSE 'unscorable' END AS status,
    prob_good, prediction
FROM {scored(f"{CURRENT_APPLICATIONS}, {LATEST_MODEL}")}"""

LABELLED_APPLICATIONS = f"""
SELECT application_id, revision, {NUMERIC_COLUMNS_SQL}, employment_type, age_group, outcome_id, label
FROM {CURRENT_APPLICATIONS} JOIN {LATEST_OUTCOMES} USING (application_id)"""
