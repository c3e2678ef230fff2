"""DuckDB reference query for the scorecard baseline."""

from riskframe.plans.shared_sql import AUC, SCORECARD, with_midranks

SCORECARD_QUALITY = f"""
WITH scored AS (
    SELECT *, median(score) OVER () AS cutoff
    FROM (SELECT label, {SCORECARD} AS score FROM applicants) WHERE label IN (0, 1) AND isfinite(score)
)
SELECT count(*) AS n_rows, min(cutoff) AS median_score,
    avg(((score > cutoff)::INT = label)::INT) AS accuracy, {AUC} AS auc
FROM {with_midranks("scored", "score")}"""
