"""DuckDB reference SQL for correlation pruning, the only model query that does not fit a model."""

from aislewise.preparation.feature_sets import CANDIDATE_FEATURES
from aislewise.queries.preparation_sql import TRAINING_USERS
from aislewise.queries.shared_sql import correlations_sql

_CANDIDATES = list(CANDIDATE_FEATURES)

PRUNE_CORRELATED_FEATURES_SQL = f"""
SELECT feature, list_position({_CANDIDATES}, feature) AS position, max(abs(correlation)) AS max_abs_correlation,
       coalesce(max_abs_correlation > 0.95, false) AS dropped
FROM (SELECT unnest({_CANDIDATES}) AS feature)
LEFT JOIN (FROM {correlations_sql(TRAINING_USERS, CANDIDATE_FEATURES)}
           WHERE list_position({_CANDIDATES}, column_b) < list_position({_CANDIDATES}, column_a)) ON column_a = feature
GROUP BY feature
"""
