"""DuckDB SQL equivalents of the score log reports."""

from riskframe.plans.shared_sql import (
    AUC,
    CONFUSION_AGGS,
    GRADE,
    N_BAD,
    N_GOOD,
    VALID_PREDICTIONS,
    WEIGHTED_METRICS,
    with_midranks,
)

_CUMULATIVE_COUNTS = f"""(
    SELECT scorer, prob_good, {N_GOOD} AS good, {N_BAD} AS bad,
        (sum(good) OVER falling)::BIGINT AS tp, (sum(bad) OVER falling)::BIGINT AS fp,
        sum(good) OVER (PARTITION BY scorer) AS n_good, sum(bad) OVER (PARTITION BY scorer) AS n_bad
    FROM {VALID_PREDICTIONS} GROUP BY scorer, prob_good WINDOW falling AS (PARTITION BY scorer ORDER BY prob_good DESC))"""

REPORT_SUMMARY = f"""
WITH measured AS (
    SELECT scorer, count(*) AS n_rows, {AUC} AS auc, {CONFUSION_AGGS}, {WEIGHTED_METRICS}
    FROM {with_midranks(VALID_PREDICTIONS, "prob_good", "scorer")} GROUP BY scorer
), lines AS (
    SELECT scorer, unnest(['Records', 'AUC-ROC', 'Accuracy', 'Precision', 'Recall', 'F1-Score']) AS metric,
        unnest([n_rows, auc, accuracy, weighted_precision, accuracy, weighted_f1]) AS value
    FROM measured
)
SELECT *, CASE WHEN metric = 'Records' THEN value::BIGINT::VARCHAR
               WHEN metric IN ('AUC-ROC', 'F1-Score') THEN value::VARCHAR::DECIMAL(9, 4)::VARCHAR
               ELSE (value * 100)::VARCHAR::DECIMAL(9, 1) || '%' END AS display
FROM lines"""

CONFUSION_COUNTS = f"SELECT scorer, label, prediction, count(*) AS n_rows FROM {VALID_PREDICTIONS} GROUP BY ALL"

CONFUSION_MATRIX = f"""
SELECT scorer, ['Bad Credit', 'Good Credit'][class + 1] AS true_class,
    count(*) FILTER (label = class AND prediction = 0) AS predicted_bad,
    count(*) FILTER (label = class AND prediction = 1) AS predicted_good
FROM (SELECT *, unnest([0, 1]) AS class FROM {VALID_PREDICTIONS}) GROUP BY scorer, class"""

PER_CLASS_METRICS = f"""
SELECT scorer, class AS label, n_true, n_predicted, n_correct,
    coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
    coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall,
    coalesce(2 * n_correct / nullif(n_true + n_predicted, 0), 0) AS class_f1
FROM (SELECT scorer, class, count(*) FILTER (label = class) AS n_true,
          count(*) FILTER (prediction = class) AS n_predicted,
          count(*) FILTER (label = class AND prediction = class) AS n_correct
      FROM (SELECT *, unnest([0, 1]) AS class FROM {VALID_PREDICTIONS}) GROUP BY scorer, class)"""

THRESHOLD_SWEEP = f"""
SELECT scorer, threshold_pct, {CONFUSION_AGGS},
    (tp + fp) / count(*) AS approval_rate, (tp + tn) / count(*) AS accuracy, fp / nullif(tp + fp, 0) AS bad_rate
FROM (SELECT scorer, label, threshold_pct, (prob_good > threshold_pct / 100)::INT AS prediction
      FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {VALID_PREDICTIONS}))
GROUP BY scorer, threshold_pct"""

ROC_POINTS = f"""
WITH kept AS (
    SELECT scorer, prob_good AS threshold, tp, fp, n_good, n_bad FROM {_CUMULATIVE_COUNTS}
    WINDOW falling AS (PARTITION BY scorer ORDER BY prob_good DESC)
    QUALIFY row_number() OVER falling = 1 OR [good, bad] IS DISTINCT FROM lead([good, bad]) OVER falling
)
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY threshold DESC) - 1 AS point_no, threshold, tp, fp,
    tp / nullif(n_good, 0) AS tpr, fp / nullif(n_bad, 0) AS fpr
FROM (SELECT * FROM kept UNION SELECT scorer, 'inf'::DOUBLE, 0, 0, n_good, n_bad FROM kept)"""

BEST_CUTOFFS = f"""
SELECT scorer, prob_good AS cutoff, tp / n_good AS tpr, fp / n_bad AS fpr,
    (tp * n_bad - fp * n_good) / (n_good * n_bad) AS separation
FROM {_CUMULATIVE_COUNTS} WHERE n_good > 0 AND n_bad > 0
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY tp * n_bad - fp * n_good DESC, prob_good DESC) = 1"""

GRADED_AUC = f"""
SELECT scorer, {N_GOOD} AS n_good, {N_BAD} AS n_bad, {AUC} AS auc, {GRADE} AS grade
FROM {with_midranks(VALID_PREDICTIONS, "prob_good", "scorer")} GROUP BY scorer"""

AUC_BY_BRANCH = f"""
SELECT scorer, branch_id, {N_GOOD} AS n_good, {N_BAD} AS n_bad, {AUC} AS auc, {GRADE} AS grade
FROM {with_midranks(VALID_PREDICTIONS, "prob_good", "scorer, branch_id")}
WHERE branch_id IS NOT NULL GROUP BY scorer, branch_id"""

QUALITY_BY_SEGMENT = f"""
WITH segmented AS (
    SELECT scorer, prob_good, prediction, opinions.label, unnest(['employment_type', 'age_group']) AS dimension,
        unnest([coalesce(employment_type, '(missing)'), coalesce(age_group, '(missing)')]) AS segment
    FROM {VALID_PREDICTIONS} AS opinions LEFT JOIN applicants USING (applicant_id)
)
SELECT scorer, dimension, segment, count(*) AS n_rows, avg(prediction) AS approval_rate,
    avg(prediction) FILTER (label = 1) AS tpr, avg(prediction) FILTER (label = 0) AS fpr, {AUC} AS auc
FROM {with_midranks("segmented", "prob_good", "scorer, dimension, segment")} GROUP BY scorer, dimension, segment"""

MONTHLY_QUALITY = f"""
WITH dated AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM {VALID_PREDICTIONS}
), months AS (
    SELECT scorer, month_start, count(*) AS n_rows, avg((prediction = label)::INT) AS accuracy,
        {AUC} AS auc, {GRADE} AS grade
    FROM {with_midranks("dated", "prob_good", "scorer, month_start")} GROUP BY scorer, month_start
)
SELECT months.*, earlier.auc AS previous_auc
FROM months LEFT JOIN months AS earlier
    ON earlier.scorer = months.scorer AND earlier.month_start + INTERVAL 1 MONTH = months.month_start"""

PROBABILITY_HISTOGRAMS = f"""
WITH spans AS (
    SELECT scorer, label, CASE WHEN min(prob_good) = max(prob_good) THEN 0.5e0 ELSE 0 END AS padding,
        min(prob_good) - padding AS lo, max(prob_good) + padding AS hi, (hi - lo) / 30 AS width
    FROM {VALID_PREDICTIONS} GROUP BY scorer, label
), bins AS (
    SELECT scorer, label, bin, lo + bin * width AS lower_edge,
        CASE WHEN bin = 29 THEN hi ELSE lo + (bin + 1) * width END AS upper_edge
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM spans)
)
SELECT scorer, label, bin, lower_edge, upper_edge,
    count(*) FILTER (prob_good >= lower_edge AND (prob_good < upper_edge OR bin = 29)) AS n_rows
FROM bins JOIN {VALID_PREDICTIONS} USING (scorer, label) GROUP BY scorer, label, bin, lower_edge, upper_edge"""

CALIBRATION_TABLE = f"""
WITH binned AS (SELECT *, least(floor(10 * prob_good), 9)::INT AS bin FROM {VALID_PREDICTIONS})
SELECT scorer, bin, count(label) AS n_rows, {N_GOOD} AS n_good, avg(prob_good) AS mean_prob, avg(label) AS good_rate
FROM (SELECT scorer, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT scorer FROM binned))
LEFT JOIN binned USING (scorer, bin) GROUP BY scorer, bin"""

SCORE_DECILES = f"""
WITH banded AS (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY scorer ORDER BY prob_good DESC) - 1)
        // count(*) OVER (PARTITION BY scorer))::INT AS decile
    FROM {VALID_PREDICTIONS}
)
SELECT scorer, decile, count(*) AS n_rows, {N_BAD} AS n_bad, min(prob_good) AS min_prob, max(prob_good) AS max_prob,
    n_bad / n_rows AS bad_rate, sum(n_bad) OVER best_first / sum(n_rows) OVER best_first AS cumulative_bad_rate
FROM banded GROUP BY scorer, decile WINDOW best_first AS (PARTITION BY scorer ORDER BY decile)"""

SCORER_DISAGREEMENT = f"""
WITH final AS (
    SELECT * FROM {VALID_PREDICTIONS}
    QUALIFY row_number() OVER (
        PARTITION BY applicant_id, scorer ORDER BY scored_at DESC, prob_good DESC, label DESC) = 1
)
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.prediction AS prediction_a, b.prediction AS prediction_b,
    count(*) AS n_applicants, count(*) FILTER (a.label = 1) AS n_good
FROM final AS a JOIN final AS b ON a.applicant_id = b.applicant_id AND a.scorer < b.scorer GROUP BY ALL"""
