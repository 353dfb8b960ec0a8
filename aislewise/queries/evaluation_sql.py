"""DuckDB reference SQL for the evaluation queries."""

from aislewise.evaluation.metrics import METRICS
from aislewise.queries.shared_sql import quantile_edges_sql


def _confusion_counts_sql(threshold: str) -> str:
    return f"""
count(*) FILTER (pred_score >= {threshold} AND actual = 1) AS tp,
count(*) FILTER (pred_score >= {threshold} AND actual = 0) AS fp,
count(*) FILTER (pred_score < {threshold} AND actual = 1) AS fn,
count(*) FILTER (pred_score < {threshold} AND actual = 0) AS tn
"""


_RATES = """
(tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""
_MCC = "coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0)"
_CLIPPED_SCORE = "least(greatest(pred_score, pow(2, -52)), 1 - pow(2, -52))"

_CUMULATIVE_COUNTS = """(
SELECT *, row_number() OVER downwards AS point,
       sum(buyers) OVER downwards::BIGINT AS tp, sum(rest) OVER downwards::BIGINT AS fp,
       sum(buyers) OVER run AS all_buyers, sum(rest) OVER run AS all_rest
FROM (SELECT model, feature_set, pred_score AS threshold, sum(actual) AS buyers, sum(1 - actual) AS rest
      FROM holdout_scores GROUP BY ALL)
WINDOW run AS (PARTITION BY model, feature_set), downwards AS (PARTITION BY model, feature_set ORDER BY threshold DESC)
)"""

EVALUATE_SCORES_SQL = f"""
SELECT model, feature_set, tp, fp, fn, tn, {_RATES}, roc_auc, pr_auc, {_MCC} AS mcc, log_loss
FROM (SELECT model, feature_set, {_confusion_counts_sql("0.5")},
             avg(-ln(CASE WHEN actual = 1 THEN {_CLIPPED_SCORE} ELSE 1 - {_CLIPPED_SCORE} END)) AS log_loss
      FROM holdout_scores GROUP BY ALL)
JOIN (SELECT model, feature_set,
             sum(buyers * (all_rest - fp + rest / 2) / nullif(all_buyers * all_rest, 0)) AS roc_auc,
             sum(buyers / nullif(all_buyers, 0) * tp / (tp + fp)) AS pr_auc
      FROM {_CUMULATIVE_COUNTS} GROUP BY ALL) USING (model, feature_set)
"""

CLASS_REPORT_SQL = f"""
WITH counts AS (
    SELECT model, feature_set, {_confusion_counts_sql("0.5")} FROM holdout_scores GROUP BY ALL
), classes AS (
    SELECT model, feature_set, label, {_RATES}, tp + fn AS support
    FROM (SELECT *, '1' AS label FROM counts UNION ALL SELECT model, feature_set, tn, fn, fp, tp, '0' FROM counts)
)
SELECT * EXCLUDE (accuracy) FROM classes
UNION ALL
SELECT model, feature_set, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model, feature_set
UNION ALL
SELECT model, feature_set, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model, feature_set
"""

SCORE_ERROR_METRICS_SQL = """
SELECT model, feature_set, count(*) AS users, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - avg(miss * miss) / nullif(var_pop(actual), 0) AS r2
FROM (SELECT *, least(greatest(pred_score, 0), 1) - actual AS miss FROM holdout_scores)
GROUP BY ALL
"""

ROC_CURVE_POINTS_SQL = f"""
SELECT model, feature_set, point, threshold, tp, fp, tp / nullif(all_buyers, 0) AS tpr, fp / nullif(all_rest, 0) AS fpr
FROM (FROM {_CUMULATIVE_COUNTS}
      UNION ALL BY NAME
      SELECT DISTINCT model, feature_set, 0 AS point, 0 AS tp, 0 AS fp, all_buyers, all_rest FROM {_CUMULATIVE_COUNTS})
"""

PRECISION_RECALL_POINTS_SQL = f"""
SELECT model, feature_set, point, threshold, tp / (tp + fp) AS "precision", tp / nullif(all_buyers, 0) AS recall,
       all_buyers / (all_buyers + all_rest) AS base_rate,
       point = count(*) FILTER (threshold >= 0.5) OVER (PARTITION BY model, feature_set) AS is_operating_point
FROM {_CUMULATIVE_COUNTS}
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT *, {_RATES}, coalesce(fp / nullif(fp + tn, 0), 0) AS fpr
FROM (SELECT model, feature_set, step, step / 100 AS threshold, {_confusion_counts_sql("step / 100")}
      FROM (SELECT *, unnest(generate_series(0, 100))::INT AS step FROM holdout_scores)
      GROUP BY model, feature_set, step)
"""

BEST_MCC_THRESHOLD_SQL = f"""
SELECT model, feature_set, step, threshold, mcc,
       step = min(step) FILTER (mcc >= peak - 1e-12) OVER (PARTITION BY model, feature_set) AS is_best
FROM (SELECT *, {_MCC} AS mcc, max({_MCC}) OVER (PARTITION BY model, feature_set) AS peak
      FROM ({THRESHOLD_SWEEP_SQL}) WHERE step BETWEEN 1 AND 99)
"""

CALIBRATION_TABLE_SQL = f"""
WITH scores AS (SELECT *, pred_score AS x FROM holdout_scores), cuts AS (
    SELECT model, feature_set, list(edge) AS edges
    FROM {quantile_edges_sql("scores", "model, feature_set", "generate_series(1, 9)", 10)} GROUP BY ALL
)
SELECT model, feature_set, len([edge FOR edge IN edges IF edge < x])::INT AS bin_id, count(*) AS users,
       avg(x) AS mean_score, avg(actual) AS buyer_share
FROM scores JOIN cuts USING (model, feature_set)
GROUP BY model, feature_set, bin_id
"""


def _histogram_sql(lower_bound: str, upper_bound: str, bins: int) -> str:
    return f"""
WITH spans AS (
    SELECT model, feature_set, {lower_bound} AS lo, {upper_bound} AS hi FROM holdout_scores GROUP BY model, feature_set
), binned AS (
    SELECT model, feature_set, actual, least({bins - 1}, floor((pred_score - lo) / (hi - lo) * {bins}))::INT AS bin_id
    FROM holdout_scores JOIN spans USING (model, feature_set)
)
SELECT model, feature_set, bin_id, lo + (hi - lo) * bin_id / {bins} AS lower_edge,
       lo + (hi - lo) * (bin_id + 1) / {bins} AS upper_edge, count(actual) AS users,
       count(*) FILTER (actual = 1) AS buyers
FROM (SELECT *, unnest(range({bins}))::INT AS bin_id FROM spans) LEFT JOIN binned USING (model, feature_set, bin_id)
GROUP BY model, feature_set, bin_id, lo, hi
"""


_PADDING = "CASE WHEN min(pred_score) = max(pred_score) THEN 0.5 ELSE 0 END"

SCORE_HISTOGRAM_SQL = _histogram_sql(
    f"min(pred_score) - {_PADDING}", f"max(pred_score) + {_PADDING}", 50
)

UNIT_SCORE_HISTOGRAM_SQL = _histogram_sql("0::DOUBLE", "1::DOUBLE", 45)

SAMPLE_SCORED_USERS_SQL = """
SELECT model, feature_set, user_id,
       row_number() OVER (PARTITION BY model, feature_set ORDER BY md5('42:' || user_id))::INT AS position,
       actual, pred_score
FROM holdout_scores
QUALIFY position <= 500
"""

_METRIC_VALUES = f"""(
SELECT model, feature_set, unnest({list(METRICS)}) AS metric,
       unnest([{", ".join(f"e.{name}" for name in METRICS)}]) AS metric_value,
       row_number() OVER (ORDER BY list_position(['linear', 'boosted', 'network'], model) NULLS LAST, model,
                          list_position(['baseline', 'event', 'category'], feature_set) NULLS LAST, feature_set)::INT
           AS run_position
FROM ({EVALUATE_SCORES_SQL}) e
)"""

MODEL_LEADERBOARD_SQL = f"""
SELECT * EXCLUDE (merit), coalesce(merit = max(merit) OVER (PARTITION BY metric, model), false) AS best_in_model,
       merit IS NOT NULL AND row_number() OVER (PARTITION BY metric ORDER BY merit DESC NULLS LAST, run_position) = 1
           AS best_overall
FROM (SELECT *, round_even(metric_value, 4) * CASE metric WHEN 'log_loss' THEN -1 ELSE 1 END AS merit
      FROM {_METRIC_VALUES})
"""

MODEL_METRIC_PROFILE_SQL = f"""
SELECT model, metric, count(metric_value) AS runs, avg(metric_value) AS mean, min(metric_value) AS minimum,
       quantile_cont(metric_value, 0.25) AS q1, median(metric_value) AS median,
       quantile_cont(metric_value, 0.75) AS q3, max(metric_value) AS maximum,
       max(metric_value) FILTER (feature_set = 'baseline') AS baseline_value,
       max(metric_value) FILTER (feature_set = 'event') AS event_value,
       max(metric_value) FILTER (feature_set = 'category') AS category_value
FROM {_METRIC_VALUES} GROUP BY model, metric
"""
