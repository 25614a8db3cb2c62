"""DuckDB reference SQL for the queries in ``features``."""

from chartcoder.queries.inputs_sql import (
    CODES_CTE,
    DICTIONARIES_CTE,
    EXAMPLES_CTE,
    TOKENIZED_NOTES_CTE,
    hash_fraction_sql,
)
from chartcoder.settings import EMBEDDING_SIZE

LABEL_DICTIONARY = f"WITH {DICTIONARIES_CTE} SELECT * FROM code_dictionary"

VOCABULARY = f"WITH {DICTIONARIES_CTE} SELECT * FROM vocabulary"

EMBEDDING_MATRIX = f"""
WITH {DICTIONARIES_CTE},
shared AS (
    SELECT word AS entry, row_number() OVER (ORDER BY token_id) AS token_id, vector
    FROM vocabulary JOIN saved_vocab USING (word)),
matrix AS (
    SELECT * FROM shared
    UNION ALL SELECT '<pad>', 0, CAST([0 FOR i IN range(100)] AS FLOAT[])
    UNION ALL SELECT '<unk>', (SELECT count(*) + 1 FROM shared),
        CAST([floor({hash_fraction_sql("i", 1)} * pow(2, 24)) / pow(2, 24) FOR i IN range(1, 101)] AS FLOAT[]))
SELECT entry, CAST(token_id AS INT) AS token_id, vector,
       CASE WHEN entry <> '<unk>' THEN sqrt(list_sum([pow(CAST(v AS DOUBLE), 2) FOR v IN vector])) END AS norm
FROM matrix"""

_VECTOR_COLUMNS = ", ".join(
    f"CAST(vector[{index + 1}] AS DOUBLE) AS col{index}"
    for index in range(EMBEDDING_SIZE)
)
EMBEDDING_COLUMNS = (
    f"SELECT entry, token_id, {_VECTOR_COLUMNS} FROM ({EMBEDDING_MATRIX})"
)

ENCODED_TOKENS = f"""
WITH {TOKENIZED_NOTES_CTE},
encoded AS (
    SELECT row_id, list(coalesce(token_index, -1) ORDER BY pos) AS ids, count(*) - count(token_index) AS misses
    FROM (SELECT row_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM tokenized)
    LEFT JOIN saved_vocab USING (word) GROUP BY row_id)
SELECT row_id, CAST(coalesce(ids, []) AS INT[]) AS token_ids, CAST(coalesce(misses, 0) AS INT) AS n_unknown
FROM tokenized LEFT JOIN encoded USING (row_id)"""

ENCODED_LABELS = f"""
WITH {CODES_CTE}
SELECT subject_id, hadm_id, CAST(list(coalesce(label_index, -1) ORDER BY code) AS INT[]) AS label_ids,
       CAST(count(*) - count(label_index) AS INT) AS n_unknown
FROM (SELECT subject_id, hadm_id, unnest(codes) AS code FROM label_sets)
LEFT JOIN saved_labels USING (code) GROUP BY subject_id, hadm_id"""

UNKNOWN_TO_TRAIN_DICTIONARIES = f"""
WITH {EXAMPLES_CTE},
words AS (SELECT hadm_id, split, unnest(tokens) AS word FROM examples),
assigned AS (SELECT hadm_id, split, unnest(codes) AS code FROM examples),
unknown_words AS (
    SELECT hadm_id FROM words
    WHERE word NOT IN (SELECT word FROM words WHERE split = 'train' GROUP BY word HAVING count(*) >= 3)),
unknown_codes AS (SELECT hadm_id FROM assigned WHERE code NOT IN (SELECT code FROM assigned WHERE split = 'train'))
SELECT hadm_id, split, CAST(len(tokens) AS INT) AS n_tokens, CAST(len(codes) AS INT) AS n_codes,
       (SELECT CAST(count(*) AS INT) FROM unknown_words u WHERE u.hadm_id = e.hadm_id) AS n_unknown_tokens,
       (SELECT CAST(count(*) AS INT) FROM unknown_codes u WHERE u.hadm_id = e.hadm_id) AS n_unknown_codes
FROM examples e"""

EXTENDED_DICTIONARIES = f"""
WITH {DICTIONARIES_CTE},
entries AS (
    SELECT 'word' AS dictionary, word AS entry, token_index AS old_index, token_index AS new_index FROM saved_vocab
    UNION ALL SELECT 'code', code, label_index, label_index FROM saved_labels
    UNION ALL SELECT 'word', word, NULL, (SELECT count(*) FROM saved_vocab) + 1 + row_number() OVER (ORDER BY word)
              FROM vocabulary ANTI JOIN saved_vocab USING (word)
    UNION ALL SELECT 'code', code, NULL, (SELECT count(*) FROM saved_labels) - 1 + row_number() OVER (ORDER BY code)
              FROM code_dictionary ANTI JOIN saved_labels USING (code))
SELECT dictionary, entry, CAST(old_index AS INT) AS old_index, CAST(new_index AS INT) AS new_index FROM entries"""

SAVED_FEATURES = """
SELECT 'word' AS dictionary, word AS entry, CAST(token_index AS INT) AS entry_index, vector FROM saved_vocab
UNION ALL SELECT 'code', code, CAST(label_index AS INT), NULL FROM saved_labels"""

PREPARED_CORPUS = f"""
WITH {DICTIONARIES_CTE},
texts AS (
    SELECT hadm_id, list(coalesce(token_id, -1) ORDER BY pos) AS token_ids,
           string_agg(CASE WHEN token_id IS NULL THEN '-' ELSE word END, ' ' ORDER BY pos) AS known_text
    FROM (SELECT hadm_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM examples)
    LEFT JOIN vocabulary USING (word) GROUP BY hadm_id),
targets AS (
    SELECT hadm_id, list(label_id ORDER BY code) AS label_ids
    FROM (SELECT hadm_id, unnest(codes) AS code FROM examples) JOIN code_dictionary USING (code) GROUP BY hadm_id)
SELECT hadm_id, subject_id, split, coalesce(token_ids, []) AS token_ids, label_ids,
       coalesce(known_text, '') AS known_text, codes
FROM examples LEFT JOIN texts USING (hadm_id) JOIN targets USING (hadm_id)"""
