"""DuckDB reference queries for the ingestion and validation jobs."""

from riskframe.plans.shared_sql import (
    VALIDATED_LINES,
    UNPIVOT_NUMERIC,
    LATEST_MODEL,
    NUMERIC_COLUMNS,
    REVISIONS,
    SPLIT_LINES,
    is_castable,
)

LOADED_LINES = f"""
SELECT line_id, status, v[1]::BIGINT AS applicant_id, v[2]::BIGINT AS age, v[3]::BIGINT AS income,
    v[4]::BIGINT AS loan_amount, v[5]::DOUBLE AS credit_utilization, v[6]::BIGINT AS repayment_history,
    v[7]::BIGINT AS num_existing_loans, v[8] AS employment_type, v[9] AS age_group, v[10]::INT AS label
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS v FROM {VALIDATED_LINES})
WHERE status != 'skipped'"""

FILE_SCHEMAS = f"""
WITH cells AS (
    SELECT file_name, column_no, CASE WHEN line_no != 1 THEN fields[column_no] END AS value
    FROM (SELECT *, unnest(range(1, 11))::INT AS column_no FROM {SPLIT_LINES})
)
SELECT file_name, column_no,
    {["applicant_id", *NUMERIC_COLUMNS, "employment_type", "age_group", "label"]}[column_no] AS column_name,
    count(value) AS n_values,
    CASE WHEN count(value) = 0 THEN 'string'
         WHEN count(*) FILTER ({is_castable("value", "INT")}) = count(value) THEN 'int'
         WHEN count(*) FILTER ({is_castable("value", "BIGINT")}) = count(value) THEN 'bigint'
         WHEN count(*) FILTER ({is_castable("value", "DOUBLE")}) = count(value) THEN 'double'
         ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_name, column_no"""

APPLICATION_PROBLEMS = f"""
WITH numbers AS (
    SELECT application_id, revision, {UNPIVOT_NUMERIC},
        unnest([21, 15000, 5000, 0.05e0, 0, 0]) AS lowest, unnest([64, 149999, 79999, 0.95e0, 9, 5]) AS highest
    FROM {REVISIONS}
), texts AS (
    SELECT application_id, revision, unnest(['employment_type', 'age_group']) AS column_name,
        unnest([employment_type, age_group]) AS value, unnest([employment_levels, age_group_levels]) AS levels
    FROM {REVISIONS}, {LATEST_MODEL}
), checked AS (
    SELECT application_id, revision, column_name,
        CASE WHEN value IS NULL OR isnan(value) THEN 'missing' WHEN isinf(value) THEN 'infinite'
             WHEN value NOT BETWEEN lowest AND highest THEN 'out_of_range' END AS problem,
        problem != 'out_of_range' AS blocks_scoring
    FROM numbers
    UNION ALL
    SELECT application_id, revision, column_name,
        CASE WHEN value IS NULL THEN 'missing' WHEN NOT list_contains(levels, value) THEN 'unseen' END, false
    FROM texts
)
SELECT * FROM checked WHERE problem IS NOT NULL"""
