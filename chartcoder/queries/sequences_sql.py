"""DuckDB reference SQL for the queries in ``sequences``."""

from chartcoder.queries.inputs_sql import (
    DECODED_SEQUENCES_CTE,
    SEQUENCES_CTE,
    hash_fraction_sql,
)

VALIDATION_SPLIT = "SELECT * FROM stored_examples WHERE split = 'valid'"

EXAMPLE_STATUS = f"WITH {SEQUENCES_CTE} SELECT example_id, status, token_ids, label_ids FROM validated"

SHAPED_SEQUENCES = f"WITH {SEQUENCES_CTE} SELECT * FROM shaped"

SHAPING_SUMMARY = f"""
WITH {SEQUENCES_CTE}
SELECT split, count(seq_length) AS n_examples, count(status) - count(seq_length) AS n_rejected,
       CAST(coalesce(sum(seq_length), 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(sum(len(shaped.label_ids)), 0) AS BIGINT) AS n_labels
FROM (SELECT unnest(['train', 'valid', 'test']) AS split)
LEFT JOIN validated USING (split) LEFT JOIN shaped USING (split, example_id) GROUP BY split"""

MULTI_HOT_LABELS = f"""
WITH {SEQUENCES_CTE}
SELECT example_id, split, [CAST(list_contains(label_ids, j) AS FLOAT) FOR j IN range(v.n_labels)] AS targets,
       CAST(len(list_distinct(label_ids)) AS INT) AS n_labels
FROM validated v WHERE status = 'ok'"""

PADDED_BATCHES = f"""
WITH {SEQUENCES_CTE},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY {hash_fraction_sql("example_id", 1)}, example_id) - 1) // 32
              AS batch_no
    FROM shaped),
placed AS (
    SELECT *, max(seq_length) OVER (PARTITION BY split, batch_no) AS width,
           CAST(row_number() OVER (PARTITION BY split, batch_no ORDER BY seq_length DESC, example_id) - 1 AS INT) AS pos
    FROM batched)
SELECT example_id, split, seq_length, batch_no, pos, width, list_resize(token_ids, width, 0) AS padded_ids
FROM placed"""

EMBEDDED_SEQUENCES = f"""
WITH {SEQUENCES_CTE}
SELECT example_id, CAST(place - 1 AS INT) AS pos, token_id,
       coalesce(vector, (SELECT weights FROM saved_weights WHERE model = 'CNN_Attn' AND tensor = 'unknown_vector'))
       AS vector
FROM (SELECT example_id, unnest(token_ids) AS token_id, generate_subscripts(token_ids, 1) AS place FROM shaped)
LEFT JOIN saved_vocab ON token_index = token_id"""

DECODED_EXAMPLES = (
    f"WITH {DECODED_SEQUENCES_CTE} SELECT example_id, sentence, codes FROM decoded"
)

SPLIT_PROFILE = f"""
WITH {SEQUENCES_CTE}
SELECT split, count(*) AS n_examples, count(*) FILTER (len(token_ids) = 0) AS n_empty,
       count(*) FILTER (len(token_ids) > 1000) AS n_truncated, CAST(sum(len(token_ids)) AS BIGINT) AS n_tokens,
       CAST(max(len(token_ids)) AS INT) AS max_length, CAST(sum(least(len(token_ids), 1000)) AS BIGINT) AS n_kept,
       CAST(sum(len([t FOR t IN token_ids[1:1000] IF t = -1])) AS BIGINT) AS n_unknown,
       avg(len(list_distinct(label_ids))) AS mean_labels
FROM validated WHERE status = 'ok' GROUP BY split"""

LABEL_SUPPORT = f"""
WITH {SEQUENCES_CTE}
SELECT CAST(label_index AS INT) AS label_index, code, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'valid') AS n_valid, count(*) FILTER (split = 'test') AS n_test,
       n_train = 0 AND n_valid + n_test > 0 AS untrained
FROM saved_labels LEFT JOIN (SELECT split, unnest(label_ids) AS label_index FROM shaped) USING (label_index)
GROUP BY label_index, code"""
