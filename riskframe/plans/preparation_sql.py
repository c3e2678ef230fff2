"""DuckDB reference queries for the train/test split and feature preparation jobs."""

from riskframe.plans.shared_sql import (
    ALL_FINITE,
    FEATURE_NAMES,
    NUMERIC_COLUMNS,
    REVISIONS,
)

_SPLIT_AND_CODES = """
labelled AS (
    SELECT *, CASE WHEN md5('42:split:' || applicant_id) < 'c' THEN 'train' ELSE 'test' END AS split
    FROM applicants WHERE label IN (0, 1)
), categories AS (
    SELECT split, unnest(['employment_type', 'age_group']) AS column_name,
        unnest([employment_type, age_group]) AS category
    FROM labelled
), codes AS (
    SELECT column_name, category,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS code
    FROM categories WHERE split = 'train' AND category IS NOT NULL GROUP BY column_name, category
)"""

_CODES = ", ".join(
    f"""coalesce((SELECT code FROM codes WHERE column_name = '{column}' AND category = {column}),
             (SELECT count(*) FROM codes WHERE column_name = '{column}'))::DOUBLE AS {feature}"""
    for column, feature in (
        ("employment_type", "employment_indexed"),
        ("age_group", "age_group_indexed"),
    )
)

SPLIT_AND_FOLDS = f"""
WITH {_SPLIT_AND_CODES}
SELECT applicant_id, split,
    CASE WHEN split = 'train'
         THEN 3 * ('0x' || md5('42:fold:' || applicant_id)[:8])::BIGINT // 4294967296 END::INT AS fold
FROM labelled"""

CATEGORY_CODES = f"""
WITH {_SPLIT_AND_CODES}, every_code AS (
    SELECT * FROM codes
    UNION ALL SELECT name, NULL, (SELECT count(*) FROM codes WHERE column_name = name)
    FROM (VALUES ('employment_type'), ('age_group')) AS names(name)
), uses AS (
    SELECT split, column_name AS used_in, CASE WHEN code IS NOT NULL THEN category END AS known
    FROM categories LEFT JOIN codes USING (column_name, category)
)
SELECT column_name, code::INT AS code, category,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM every_code LEFT JOIN uses ON used_in = column_name AND known IS NOT DISTINCT FROM category
GROUP BY ALL"""

RAW_FEATURES = f"""
WITH {_SPLIT_AND_CODES}
SELECT application_id, revision, {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_COLUMNS)}, {_CODES}
FROM {REVISIONS} WHERE {" AND ".join(f"NOT isnan({name}::DOUBLE)" for name in NUMERIC_COLUMNS)}"""

_SCALED = ", ".join(
    f"""coalesce({feature} / (SELECT stddev_samp({feature}) FROM coded WHERE split = 'train'
                             HAVING count(DISTINCT {feature}) > 1), 0) AS {column}_scaled"""
    for column, feature in zip(
        [*NUMERIC_COLUMNS, "employment_type", "age_group"], FEATURE_NAMES
    )
)

SCALED_FEATURES = f"""
WITH {_SPLIT_AND_CODES}, coded AS (SELECT *, {_CODES} FROM labelled WHERE {ALL_FINITE})
SELECT applicant_id, split, label, {_SCALED} FROM coded"""
