"""DuckDB reference queries for the profiling jobs."""

from riskframe.plans.shared_sql import (
    AGE_BAND,
    ALL_FINITE,
    CURRENT_APPLICATIONS,
    UNPIVOT_NUMERIC,
    N_BAD,
    N_GOOD,
    NUMERIC_COLUMNS,
    NUMERIC_COLUMNS_SQL,
    with_midranks,
)

APPLICANT_PROFILE = f"""
WITH columns AS (
    SELECT column_name, count(*) FILTER (value IS NULL OR isnan(value)) AS missing,
        [count(value), avg(value),
         CASE WHEN count(value) < 2 THEN NULL WHEN bool_or(NOT isfinite(value)) THEN 'NaN'::DOUBLE
              ELSE stddev_samp(value) FILTER (isfinite(value)) END,
         min(value), max(value)] AS described
    FROM (SELECT {UNPIVOT_NUMERIC} FROM applicants) GROUP BY column_name
), listed AS (
    SELECT column_name, coalesce(missing, 0) AS missing, coalesce(described, [0]) AS described
    FROM (SELECT unnest({NUMERIC_COLUMNS}) AS column_name) LEFT JOIN columns USING (column_name)
)
SELECT '*' AS column_name, 'rows' AS statistic, count(*)::DOUBLE AS value FROM applicants
UNION ALL SELECT '*', 'columns', count(*) FROM (DESCRIBE applicants)
UNION ALL SELECT column_name, 'missing', missing FROM listed
UNION ALL SELECT column_name, unnest(['count', 'mean', 'stddev', 'min', 'max']), unnest(described)
    FROM listed WHERE column_name NOT IN ('age', 'num_existing_loans')
UNION ALL SELECT 'label', 'count_' || coalesce(label::VARCHAR, 'null'), count(*) FROM applicants GROUP BY label"""

TABLE_SHAPE = """
SELECT name AS column_name, (cid + 1)::INT AS column_no,
    CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM applicants) AS n_rows, (count(*) OVER ())::INT AS n_columns
FROM pragma_table_info('applicants')"""

FIRST_APPLICANTS = "SELECT * FROM applicants ORDER BY applicant_id LIMIT 5"

CLASS_BALANCE = f"""
SELECT count(*) AS n_rows, {N_GOOD} AS n_good, {N_BAD} AS n_bad, n_rows - n_good - n_bad AS n_other,
    n_good / nullif(n_good + n_bad, 0) AS good_rate
FROM applicants"""

GOOD_RATE_BY_SEGMENT = f"""
SELECT coalesce({AGE_BAND}, '(missing)') AS age_band, coalesce(employment_type, '(missing)') AS employment_type,
    {N_GOOD} AS n_good, {N_BAD} AS n_bad, n_good / count(*) AS good_rate
FROM applicants WHERE label IN (0, 1) GROUP BY 1, 2"""

STATISTICS_BY_CLASS = f"""
WITH numbers AS (
    SELECT *, value IS NULL OR isnan(value) AS is_missing, CASE WHEN isfinite(value) THEN value END AS finite
    FROM (SELECT label, {UNPIVOT_NUMERIC} FROM applicants)
)
SELECT label, column_name, count(*) FILTER (is_missing) AS n_missing, count(finite) AS n_finite,
    avg(finite) AS mean, stddev_samp(finite) AS stddev,
    min(finite) AS min_value, median(finite) AS median, max(finite) AS max_value
FROM (SELECT label, unnest({NUMERIC_COLUMNS}) AS column_name FROM (VALUES (0), (1)) AS labels(label))
LEFT JOIN numbers USING (label, column_name)
GROUP BY label, column_name"""

FEATURE_DRIFT = f"""
WITH base AS (
    SELECT * FROM (SELECT {UNPIVOT_NUMERIC} FROM applicants) WHERE isfinite(value)
), fresh AS (
    SELECT * FROM (SELECT date_trunc('month', received_at)::DATE AS month_start, {UNPIVOT_NUMERIC}
                   FROM {CURRENT_APPLICATIONS})
    WHERE isfinite(value)
), bins AS (
    SELECT column_name,
        CASE WHEN bin = 0 THEN '-inf'::DOUBLE ELSE sorted[ceil(bin * len(sorted) / 10)::BIGINT] END AS above,
        CASE WHEN bin = 9 THEN 'inf'::DOUBLE ELSE sorted[ceil((bin + 1) * len(sorted) / 10)::BIGINT] END AS up_to, bin
    FROM (SELECT *, unnest(range(10)) AS bin
          FROM (SELECT column_name, list(value ORDER BY value) AS sorted FROM base GROUP BY column_name))
), base_shares AS (
    SELECT column_name, bin, count(*) AS n_base,
        (count(*) FILTER (value > above AND value <= up_to) + 0.5e0) / (n_base + 5) AS base_share
    FROM base JOIN bins USING (column_name) GROUP BY column_name, bin
), new_shares AS (
    SELECT month_start, column_name, bin, count(*) AS n_new,
        (count(*) FILTER (value > above AND value <= up_to) + 0.5e0) / (n_new + 5) AS new_share
    FROM fresh JOIN bins USING (column_name) GROUP BY month_start, column_name, bin
)
SELECT month_start, column_name, n_base, n_new, sum((new_share - base_share) * ln(new_share / base_share)) AS psi
FROM new_shares JOIN base_shares USING (column_name, bin) GROUP BY ALL"""

_CORRELATION_COLUMNS = [*NUMERIC_COLUMNS, "label"]

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest({_CORRELATION_COLUMNS}) AS name, unnest(range(7)) AS place),
cells AS (
    SELECT applicant_id, unnest(range(7)) AS place, unnest([{NUMERIC_COLUMNS_SQL}, label]::DOUBLE[]) AS value
    FROM applicants WHERE label IN (0, 1) AND {ALL_FINITE}
), ranked AS {with_midranks("cells", "value", "place")},
measured AS (
    SELECT a.place AS one, b.place AS other, corr(a.value, b.value) AS pearson, corr(a.midrank, b.midrank) AS spearman
    FROM ranked a JOIN ranked b USING (applicant_id)
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT a.name AS column_a, b.name AS column_b, (SELECT count(*) FROM cells WHERE place = 0) AS n_rows, pearson, spearman
FROM names a JOIN names b ON a.place < b.place LEFT JOIN measured ON one = a.place AND other = b.place"""

VINTAGE_BAD_RATES = f"""
WITH vintages AS (
    SELECT application_id, date_trunc('month', min(received_at))::DATE AS vintage_start,
        count(*) OVER (PARTITION BY date_trunc('month', min(received_at))) AS n_applications
    FROM applications GROUP BY application_id
), outcomes AS (
    SELECT *, date_trunc('month', reported_at)::DATE AS month
    FROM loan_outcomes JOIN vintages USING (application_id) WHERE label IN (0, 1)
), standing AS (
    SELECT *
    FROM (SELECT DISTINCT vintage_start, month AS month_start FROM outcomes) JOIN outcomes USING (vintage_start)
    WHERE month <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, application_id ORDER BY reported_at DESC, outcome_id DESC) = 1
)
SELECT vintage_start, month_start, date_diff('month', vintage_start, month_start)::INT AS months_on_book,
    n_applications, {N_GOOD} AS n_good, {N_BAD} AS n_bad, {N_BAD} / count(*) AS bad_rate
FROM standing GROUP BY ALL"""
