"""DuckDB SQL fragments shared by the queries of several jobs."""

NUMERIC_COLUMNS_SQL = "age, income, loan_amount, credit_utilization, repayment_history, num_existing_loans"
NUMERIC_COLUMNS = NUMERIC_COLUMNS_SQL.split(", ")
FEATURE_NAMES = [*NUMERIC_COLUMNS, "employment_indexed", "age_group_indexed"]

ALL_FINITE = f"coalesce({' AND '.join(f'isfinite({name}::DOUBLE)' for name in NUMERIC_COLUMNS)}, false)"

# Use in a SELECT list to unpivot the numeric columns into (column_name, value) rows.
UNPIVOT_NUMERIC = f"unnest({NUMERIC_COLUMNS}) AS column_name, unnest([{NUMERIC_COLUMNS_SQL}]::DOUBLE[]) AS value"

AGE_BAND = "CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' WHEN age >= 50 THEN 'Senior' END"

SCORECARD = """
    3e-5 * income - 5e-6 * loan_amount - 1.5e0 * credit_utilization
    + 0.4e0 * repayment_history - 0.3e0 * num_existing_loans
    + CASE employment_type WHEN 'Salaried' THEN 0.8e0 WHEN 'Self-Employed' THEN 0.2e0 ELSE -1e0 END"""

GRADE = "CASE WHEN auc > 0.85e0 THEN 'excellent' WHEN auc > 0.75e0 THEN 'good' WHEN auc >= 0 THEN 'needs tuning' END"

REVISIONS = "(SELECT DISTINCT * FROM applications)"

CURRENT_APPLICATIONS = """(
    SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY revision DESC) = 1)"""

LATEST_OUTCOMES = """(
    SELECT * FROM loan_outcomes WHERE label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY reported_at DESC, outcome_id DESC) = 1)"""

VALID_PREDICTIONS = """(
    SELECT *, (prob_good > 0.5e0)::INT AS prediction
    FROM score_log WHERE label IN (0, 1) AND prob_good BETWEEN 0 AND 1 AND NOT isnan(prob_good))"""

LATEST_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"


def scored(relation: str) -> str:
    """Build a subquery that adds ``features``, ``margin``, ``prob_good`` and ``prediction``.

    ``relation`` must include the columns of a saved model.
    """
    terms = " + ".join(
        f"CASE WHEN deviations[{n}] = 0 THEN 0 ELSE weights[{n}] * features[{n}] / deviations[{n}] END"
        for n in range(1, len(FEATURE_NAMES) + 1)
    )
    return f"""(
    SELECT *,
        [{NUMERIC_COLUMNS_SQL},
         coalesce(list_position(employment_levels, employment_type) - 1, len(employment_levels)),
         coalesce(list_position(age_group_levels, age_group) - 1, len(age_group_levels))]::DOUBLE[] AS features,
        CASE WHEN {ALL_FINITE} THEN intercept + ({terms}) END AS margin,
        1 / (1 + exp(-margin)) AS prob_good,
        (prob_good > threshold)::INT AS prediction
    FROM {relation})"""


def with_midranks(relation: str, score_col: str, partition_by: str = "") -> str:
    """Build a subquery that adds ``midrank``, each score's average rank within its partition, for use by ``AUC``."""
    window = (
        f"PARTITION BY {partition_by} ORDER BY {score_col}"
        if partition_by
        else f"ORDER BY {score_col}"
    )
    return f"(SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS midrank FROM {relation} WINDOW w AS ({window}))"


N_GOOD = "count(*) FILTER (label = 1)"
N_BAD = "count(*) FILTER (label = 0)"

# The Mann-Whitney rank-sum form of the area under the ROC curve.
AUC = f"(sum(midrank) FILTER (label = 1) - {N_GOOD} * ({N_GOOD} + 1) / 2) / nullif({N_GOOD} * {N_BAD}, 0)"

CONFUSION_AGGS = """
    count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn"""

WEIGHTED_METRICS = """
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    ((tp + fn) * coalesce(tp / nullif(tp + fp, 0), 0) + (tn + fp) * coalesce(tn / nullif(tn + fn, 0), 0))
        / (tp + fp + fn + tn) AS weighted_precision,
    ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / (tp + fp + fn + tn) AS weighted_f1"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_TEN_FIELDS = ",".join([_FIELD] * 10)
_FIELD_LIST = ", ".join(f"found.f{n}" for n in range(10))

# Parse each CSV line into ``fields``, which is null unless the line has exactly ten well-formed fields.
SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_TEN_FIELDS}') THEN list_transform(
        [{_FIELD_LIST}], lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) END AS fields
    FROM (SELECT *, regexp_extract(line_text, '^{_TEN_FIELDS}$', {[f"f{n}" for n in range(10)]}) AS found
          FROM applicant_lines))"""


def is_castable(expr: str, sql_type: str) -> str:
    """Build a predicate that checks a CSV value has a valid format and range for the numeric ``sql_type``."""
    if sql_type == "DOUBLE":
        return rf"regexp_full_match({expr}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Inf')"
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS {sql_type}) IS NOT NULL)"


_NUMERIC_FIELDS = {
    1: "BIGINT",
    2: "BIGINT",
    3: "BIGINT",
    4: "BIGINT",
    5: "DOUBLE",
    6: "BIGINT",
    7: "BIGINT",
    10: "INT",
}
_ALL_CASTABLE = " AND ".join(
    f"(fields[{n}] IS NULL OR {is_castable(f'fields[{n}]', sql_type)})"
    for n, sql_type in _NUMERIC_FIELDS.items()
)

VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN line_no = 1 OR coalesce(line_text, '') = '' THEN 'skipped'
                   WHEN fields IS NULL THEN 'bad_shape'
                   WHEN {_ALL_CASTABLE} THEN 'ok' ELSE 'bad_number' END AS status
    FROM {SPLIT_LINES})"""
