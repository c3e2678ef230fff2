"""DuckDB reference query for the scores of the exported models."""

from riskframe.plans.shared_sql import ALL_FINITE, CURRENT_APPLICATIONS, scored

ALL_MODEL_SCORES = f"""
SELECT model_id, application_id, features[7] AS employment_indexed, features[8] AS age_group_indexed, prob_good,
    prediction
FROM {scored(f"{CURRENT_APPLICATIONS}, saved_models")} WHERE {ALL_FINITE}"""
