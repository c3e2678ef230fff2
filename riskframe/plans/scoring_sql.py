"""DuckDB SQL equivalents of the scoring jobs."""

from riskframe.plans.shared_sql import (
    ALL_FINITE,
    AUC,
    CURRENT_APPLICATIONS,
    FEATURE_NAMES,
    LATEST_OUTCOMES,
    LATEST_MODEL,
    REVISIONS,
    scored,
    with_midranks,
)

LATEST_MODEL_SCORES = f"""
SELECT application_id, revision, model_id, margin, prob_good, prediction
FROM {scored(f"applications, {LATEST_MODEL}")} WHERE {ALL_FINITE}"""

POINT_IN_TIME_SCORES = f"""
SELECT application_id, revision, model_id, prob_good, prediction
FROM {scored(f"{REVISIONS} LEFT JOIN saved_models ON live_from <= received_at")}
QUALIFY row_number() OVER (PARTITION BY application_id, revision ORDER BY live_from DESC, model_id DESC) = 1"""

DECLINE_REASONS = f"""
WITH means AS (
    SELECT n, CASE WHEN min(features[n]) = max(features[n]) THEN min(features[n]) ELSE avg(features[n]) END AS mean
    FROM (SELECT features, unnest(range(1, 9)) AS n FROM {scored(f"applicants, {LATEST_MODEL}")} WHERE {ALL_FINITE})
    GROUP BY n
), contributions AS (
    SELECT application_id, n,
        CASE WHEN deviations[n] = 0 THEN 0 ELSE weights[n] * (features[n] - mean) / deviations[n] END AS contribution
    FROM {scored(f"{CURRENT_APPLICATIONS}, {LATEST_MODEL}")}, means WHERE prediction = 0
)
SELECT application_id, (row_number() OVER (PARTITION BY application_id ORDER BY contribution, n))::INT AS reason_no,
    {FEATURE_NAMES}[n] AS feature, contribution
FROM contributions WHERE contribution < 0 QUALIFY reason_no <= 3"""

FEATURE_IMPORTANCE = f"""
SELECT model_id, {FEATURE_NAMES}[n] AS feature,
    (row_number() OVER (PARTITION BY model_id ORDER BY abs(weights[n]) DESC, n))::INT AS importance_rank,
    weights[n] AS coefficient, CASE WHEN weights[n] > 0 THEN 'increases' ELSE 'decreases' END AS direction
FROM (SELECT *, unnest(range(1, 9)) AS n FROM saved_models)"""

BACKTEST = f"""
WITH loans AS (
    SELECT * FROM {CURRENT_APPLICATIONS} JOIN {LATEST_OUTCOMES} USING (application_id) WHERE {ALL_FINITE}
)
SELECT model_id, count(label) AS n_rows, {AUC} AS auc,
    avg((prediction = label)::INT) AS accuracy, avg(prediction) AS approval_rate
FROM saved_models LEFT JOIN {with_midranks(scored("loans, saved_models"), "margin", "model_id")} USING (model_id)
GROUP BY model_id"""
