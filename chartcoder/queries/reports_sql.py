"""DuckDB reference SQL for the queries in ``reports``."""

from chartcoder.operators.evaluation import METRICS
from chartcoder.queries.inputs_sql import DECODED_SEQUENCES_CTE

_LOG_LINES_CTE = "lines AS (SELECT DISTINCT * FROM batch_log)"


def _weighted_mean_sql(metric: str, condition: str = "true", window: str = "") -> str:
    filter_clause = (
        f"FILTER ({condition} AND batch_size > 0 AND isfinite({metric})) {window}"
    )
    return (
        f"sum({metric} * batch_size) {filter_clause} / sum(batch_size) {filter_clause}"
    )


ALIGNED_PREDICTIONS = f"""
WITH {DECODED_SEQUENCES_CTE},
predictions AS (SELECT DISTINCT * FROM saved_predictions),
predicted AS (
    SELECT example_id, model, string_agg(coalesce(code, '-'), ',' ORDER BY place) AS listed
    FROM (SELECT *, unnest(top_labels) AS label_index, generate_subscripts(top_labels, 1) AS place FROM predictions)
    LEFT JOIN saved_labels USING (label_index) GROUP BY ALL
    UNION ALL SELECT example_id, model, '' FROM predictions WHERE len(top_labels) = 0)
SELECT example_id, sentence[1:100] || '...' AS preview, codes AS true_codes,
       max(listed) FILTER (model = 'CNN_Attn') AS cnn_codes, max(listed) FILTER (model = 'GRU') AS gru_codes,
       max(listed) FILTER (model = 'LSTM') AS lstm_codes
FROM decoded LEFT JOIN predicted USING (example_id) WHERE split = 'test' GROUP BY example_id, sentence, codes"""

PREDICTION_REPORT = f"SELECT * EXCLUDE (true_codes) FROM ({ALIGNED_PREDICTIONS}) ORDER BY example_id LIMIT 5"

MOST_PREDICTED_CODES = """
WITH counts AS (
    SELECT model, label_index, count(*) AS n
    FROM (SELECT model, unnest(top_labels) AS label_index FROM (SELECT DISTINCT * FROM saved_predictions))
    WHERE label_index IS NOT NULL GROUP BY ALL)
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY n DESC, c.label_index) AS INT) AS rank,
       c.label_index, coalesce(code, '-') AS code, n
FROM counts c LEFT JOIN saved_labels USING (label_index) QUALIFY rank <= 5"""

MODEL_AGREEMENT = """
WITH lists AS (
    SELECT DISTINCT example_id, model, [l FOR l IN top_labels IF l IS NOT NULL] AS best FROM saved_predictions)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_examples,
       count(*) FILTER (a.best[1] = b.best[1]) AS n_same_first,
       count(*) FILTER (list_sort(list_distinct(a.best)) = list_sort(list_distinct(b.best))) AS n_same_set,
       avg(len(list_intersect(a.best, b.best))) AS mean_shared
FROM lists a JOIN lists b ON a.example_id = b.example_id AND a.model < b.model
WHERE len(a.best) > 0 AND len(b.best) > 0 GROUP BY ALL"""

LEARNING_CURVES = f"""
WITH {_LOG_LINES_CTE}
SELECT run_id, model, epoch,
       {_weighted_mean_sql("loss", "split = 'train'")} AS train_loss, {_weighted_mean_sql("loss", "split = 'valid'")} AS valid_loss,
       {_weighted_mean_sql("example_auc", "split = 'train'")} AS train_auc, {_weighted_mean_sql("example_auc", "split = 'valid'")} AS valid_auc
FROM lines GROUP BY ALL"""

EPOCH_MEANS = f"""
WITH {_LOG_LINES_CTE},
long AS (SELECT *, unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS figure FROM lines)
SELECT run_id, model, epoch, split, metric,
       CAST(coalesce(sum(batch_size) FILTER (batch_size > 0 AND isfinite(figure)), 0) AS BIGINT) AS n_examples,
       coalesce(sum(figure * batch_size) FILTER (batch_size > 0 AND isfinite(figure)), 0) AS total,
       {_weighted_mean_sql("figure")} AS mean
FROM long GROUP BY ALL"""

_RUNNING_MEAN_COLUMNS = ", ".join(
    f"{_weighted_mean_sql(metric, window='OVER so_far')} AS avg_{metric}"
    for metric in METRICS
)
RUNNING_MEANS = f"""
WITH {_LOG_LINES_CTE}
SELECT run_id, model, epoch, split, batch_no,
       CAST(sum(greatest(batch_size, 0)) OVER so_far AS BIGINT) AS examples_so_far, {_RUNNING_MEAN_COLUMNS}
FROM lines WINDOW so_far AS (PARTITION BY run_id, model, epoch, split ORDER BY batch_no)"""

EARLY_STOPPING = f"""
WITH RECURSIVE epochs AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY epoch) AS step FROM ({LEARNING_CURVES})),
walk AS (
    SELECT DISTINCT run_id, model, CAST(0 AS BIGINT) AS step, CAST(NULL AS INT) AS best_epoch,
           CAST(NULL AS DOUBLE) AS best_auc, CAST(NULL AS INT) AS stop_epoch, 0 AS waited
    FROM epochs
    UNION ALL
    SELECT run_id, model, step, if(improves, epoch, best_epoch), if(improves, valid_auc, best_auc), epoch,
           if(improves, 0, waited + 1)
    FROM (SELECT e.*, best_epoch, best_auc, waited, valid_auc - coalesce(best_auc, 0) > 1e-9 AS improves
          FROM walk w JOIN epochs e ON e.run_id = w.run_id AND e.model = w.model AND e.step = w.step + 1
          WHERE waited < 2))
SELECT run_id, model, best_epoch, best_auc, stop_epoch, waited = 2 AS stopped
FROM walk QUALIFY step = max(step) OVER (PARTITION BY run_id, model)"""

MODEL_LEADERBOARD = f"""
SELECT model, count(*) AS n_runs, count(best_epoch) AS n_selected, avg(best_auc) AS mean_auc, max(best_auc) AS max_auc,
       avg(best_epoch) AS mean_best_epoch, count(*) FILTER (best_auc >= highest - 1e-9) AS n_wins
FROM (SELECT *, max(best_auc) OVER (PARTITION BY run_id) AS highest FROM ({EARLY_STOPPING})) GROUP BY model"""

DIVERGED_RUNS = f"""
WITH {_LOG_LINES_CTE},
ordered AS (
    SELECT *, last_value(CASE WHEN isfinite(loss) THEN loss END IGNORE NULLS) OVER so_far AS last_finite_loss,
           count(*) OVER (PARTITION BY run_id, model) - row_number() OVER so_far AS n_later_lines
    FROM lines WHERE split = 'train' WINDOW so_far AS (PARTITION BY run_id, model ORDER BY epoch, batch_no))
SELECT run_id, model, epoch, batch_no, last_finite_loss, n_later_lines FROM ordered WHERE isnan(loss)
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY epoch, batch_no) = 1"""
