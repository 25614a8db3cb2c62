"""DuckDB reference SQL for the queries in ``metrics``."""

_CELLS_CTE = """
finite AS (
    SELECT DISTINCT ON (example_id, model) * FROM logged_scores
    WHERE len(logits) > 0 AND len([z FOR z IN logits IF isfinite(z)]) = len(logits)),
logit_cells AS (
    SELECT *, CAST(logit AS DOUBLE) AS z, 1 / (1 + exp(least(-z, 700))) AS probability,
           CAST(row_number() OVER (PARTITION BY example_id, model ORDER BY logit DESC, label_index) AS INT) AS rank
    FROM (SELECT * EXCLUDE (logits), unnest(logits) AS logit,
                 CAST(generate_subscripts(logits, 1) - 1 AS INT) AS label_index FROM finite)),
cells AS (
    SELECT *, coalesce(list_contains(true_labels, label_index), false) AS y, probability >= 0.2 AS p,
           greatest(z, 0) - z * CAST(y AS INT) + ln(1 + exp(-abs(z))) AS loss
    FROM logit_cells WHERE true_labels IS NOT NULL)"""

_OUTCOME_COLUMNS = """count(*) FILTER (y AND p) AS tp, count(*) FILTER (NOT y AND p) AS fp,
    count(*) FILTER (y AND NOT p) AS fn, count(*) FILTER (NOT y AND NOT p) AS tn"""

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

_MICRO_METRIC_COLUMNS = f"""coalesce(tp / nullif(tp + fp, 0), 0) AS micro_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS micro_recall, {_F1} AS micro_f1"""


def _outcome_counts_sql(keys: str) -> str:
    return f"(SELECT {keys}, {_OUTCOME_COLUMNS} FROM cells GROUP BY {keys})"


def _rank_sum_auc_sql(keys: str) -> str:
    return f"""(
    SELECT {keys}, count(*) FILTER (y) AS n_true, count(*) FILTER (NOT y) AS n_false,
           (sum(mid_rank) FILTER (y) - n_true * (n_true + 1) / 2) / nullif(n_true * n_false, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY z) + (count(*) OVER (PARTITION BY {keys}, z) - 1) / 2
                    AS mid_rank FROM cells)
    GROUP BY {keys})"""


TOP_LABELS = f"WITH {_CELLS_CTE} SELECT example_id, model, rank, label_index, logit FROM logit_cells WHERE rank <= 5"

PREDICTED_LABELS = f"""
WITH {_CELLS_CTE} SELECT example_id, model, label_index, probability FROM logit_cells WHERE probability >= 0.2"""

CROSS_ENTROPY = f"""
WITH {_CELLS_CTE}
SELECT model, split, count(DISTINCT example_id) AS n_examples, count(*) AS n_cells, avg(loss) AS loss
FROM cells GROUP BY ALL"""

CONFUSION_COUNTS = f"""
WITH {_CELLS_CTE}
SELECT model, split, coalesce(label_index, -1) AS label_index, {_OUTCOME_COLUMNS}
FROM cells GROUP BY model, split, ROLLUP (label_index)"""

ACCURACY = f"""
WITH {_CELLS_CTE}
SELECT model, split, avg((tp + tn) / (tp + fp + fn + tn)) AS macro_accuracy,
       sum(tp + tn) / sum(tp + fp + fn + tn) AS micro_accuracy
FROM {_outcome_counts_sql("model, split, label_index")} GROUP BY ALL"""

MICRO_F1 = f"WITH {_CELLS_CTE} SELECT model, split, {_MICRO_METRIC_COLUMNS} FROM {_outcome_counts_sql('model, split')}"

MACRO_F1 = f"""
WITH {_CELLS_CTE}
SELECT model, split, count(*) AS n_labels, count(*) FILTER (tp > 0) AS n_hit_labels,
       coalesce(avg({_F1}) FILTER (tp > 0), 0) AS macro_f1, avg({_F1}) AS macro_f1_all
FROM {_outcome_counts_sql("model, split, label_index")} GROUP BY ALL"""

PER_CODE_F1 = f"""
WITH {_CELLS_CTE}
SELECT model, split, o.label_index, coalesce(code, '-') AS code, tp + fn AS n_true, tp + fp AS n_predicted,
       coalesce(tp / nullif(tp + fp, 0), 0) AS label_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS label_recall,
       {_F1} AS f1
FROM {_outcome_counts_sql("model, split, label_index")} o LEFT JOIN saved_labels USING (label_index)"""

MICRO_AUC = f"WITH {_CELLS_CTE} SELECT * FROM {_rank_sum_auc_sql('model, split')}"

EXAMPLE_AUC = f"""
WITH {_CELLS_CTE}
SELECT model, split, count(auc) AS n_defined, count(*) - count(auc) AS n_undefined, avg(auc) AS auc
FROM {_rank_sum_auc_sql("model, split, example_id")} GROUP BY ALL"""

PER_LABEL_AUC = f"""
WITH {_CELLS_CTE}
SELECT *, avg(auc) OVER (PARTITION BY model, split) AS macro_auc FROM {_rank_sum_auc_sql("model, split, label_index")}"""

BATCH_AVERAGED_METRICS = f"""
WITH {_CELLS_CTE},
overall AS (
    SELECT model, split, batch_id, count(DISTINCT example_id) AS n, avg(loss) AS loss, {_OUTCOME_COLUMNS}
    FROM cells GROUP BY ALL),
by_label AS (
    SELECT model, split, batch_id, coalesce(avg({_F1}) FILTER (tp > 0), 0) AS macro_f1
    FROM {_outcome_counts_sql("model, split, batch_id, label_index")} GROUP BY ALL),
by_example AS (
    SELECT model, split, batch_id, avg(auc) AS own_auc
    FROM {_rank_sum_auc_sql("model, split, batch_id, example_id")} GROUP BY ALL)
SELECT model, split, count(*) AS n_batches, CAST(sum(n) AS BIGINT) AS n_examples, sum(n * loss) / sum(n) AS loss,
       sum(n * (tp + tn) / (tp + fp + fn + tn)) / sum(n) AS accuracy, sum(n * {_F1}) / sum(n) AS micro_f1,
       sum(n * macro_f1) / sum(n) AS macro_f1, sum(n * auc) / sum(n) FILTER (auc IS NOT NULL) AS micro_auc,
       sum(n * own_auc) / sum(n) FILTER (own_auc IS NOT NULL) AS example_auc
FROM overall JOIN by_label USING (model, split, batch_id) JOIN by_example USING (model, split, batch_id)
JOIN {_rank_sum_auc_sql("model, split, batch_id")} USING (model, split, batch_id)
GROUP BY model, split"""

CONFUSION_MATRIX = f"""
WITH {_CELLS_CTE},
classified AS (
    SELECT model, example_id, true_labels[1] AS true_label, label_index AS predicted_label
    FROM logit_cells WHERE rank = 1 AND true_labels[1] IS NOT NULL),
classes AS (SELECT model, true_label AS label FROM classified UNION SELECT model, predicted_label FROM classified),
grid AS (SELECT model, t.label AS true_label, p.label AS predicted_label FROM classes t JOIN classes p USING (model))
SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY model, predicted_label), 0), 0) AS share
FROM (SELECT model, true_label, predicted_label, count(example_id) AS n
      FROM grid LEFT JOIN classified USING (model, true_label, predicted_label) GROUP BY ALL)"""

THRESHOLD_SWEEP = f"""
WITH {_CELLS_CTE},
decisions AS (
    SELECT *, probability >= threshold_pct / 100 AS p
    FROM (SELECT model, split, y, probability, CAST(unnest(range(5, 100, 5)) AS INT) AS threshold_pct FROM cells))
SELECT * EXCLUDE (tn), {_MICRO_METRIC_COLUMNS}
FROM (SELECT model, split, threshold_pct, {_OUTCOME_COLUMNS} FROM decisions GROUP BY ALL)"""

PRECISION_RECALL_AT_K = f"""
WITH {_CELLS_CTE},
per_example AS (
    SELECT model, split, example_id, k, count(*) FILTER (y AND rank <= k) AS found, count(*) FILTER (y) AS n_true
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM cells) GROUP BY ALL)
SELECT model, split, k, count(*) AS n_examples, CAST(sum(found) AS BIGINT) AS hits,
       sum(found) / (k * count(*)) AS precision_at_k, avg(found / nullif(n_true, 0)) AS recall_at_k
FROM per_example GROUP BY model, split, k"""

TUNED_THRESHOLDS = f"""
WITH {_CELLS_CTE},
candidates AS (
    SELECT model, label_index, z AS cut_logit,
           2 * sum(CAST(y AS INT)) OVER above / (count(*) OVER above + sum(CAST(y AS INT)) OVER whole) AS valid_f1
    FROM cells WHERE split = 'valid'
    WINDOW whole AS (PARTITION BY model, label_index), above AS (PARTITION BY model, label_index ORDER BY z DESC)),
chosen AS (
    SELECT * FROM candidates WHERE valid_f1 > 0
    QUALIFY row_number() OVER (PARTITION BY model, label_index ORDER BY valid_f1 DESC, cut_logit DESC) = 1)
SELECT model, label_index, cut_logit, valid_f1,
       coalesce(2 * count(*) FILTER (y AND z >= cut_logit)
                / nullif(count(*) FILTER (y) + count(*) FILTER (z >= cut_logit), 0), 0) AS test_f1,
       coalesce(2 * count(*) FILTER (y AND p) / nullif(count(*) FILTER (y) + count(*) FILTER (p), 0), 0)
       AS default_test_f1
FROM chosen LEFT JOIN (SELECT * FROM cells WHERE split = 'test') USING (model, label_index)
GROUP BY model, label_index, cut_logit, valid_f1"""

LOSS_AND_OUTCOMES = f"""
WITH {_CELLS_CTE}
SELECT *, {_F1} AS micro_f1
FROM (SELECT model, split, count(DISTINCT example_id) AS n_examples, {_OUTCOME_COLUMNS}, avg(loss) AS loss
      FROM cells GROUP BY ALL)"""

CALIBRATION = f"""
WITH {_CELLS_CTE}
SELECT model, split, CAST(least(floor(probability * 10), 9) * 10 AS INT) AS from_pct, count(*) AS n_cells,
       avg(probability) AS mean_probability, avg(CAST(y AS INT)) AS true_share
FROM cells GROUP BY ALL"""
