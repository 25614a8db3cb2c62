"""Shared DuckDB SQL fragments. Each CTE constant defines one or more entries of a WITH clause."""


def split_words_sql(text: str) -> str:
    """Return SQL that splits text into lowercase words.

    U+0130 (capital I with a dot) is replaced first because DuckDB's lower() would drop the dot.
    """
    return f"regexp_extract_all(lower(replace(coalesce({text}, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+')"


def tokenize_sql(text: str) -> str:
    return f"[word FOR word IN {split_words_sql(text)} IF NOT regexp_full_match(word, '[0-9]+')]"


def hash_fraction_sql(key: str, seed: int) -> str:
    """Return SQL that hashes a key and seed to a deterministic fraction in [0, 1)."""
    return f"(CAST('0x' || md5('{seed}:' || {key})[1:12] AS BIGINT) / pow(16, 12))"


CODES_CTE = """
codes AS (
    SELECT kind, row_id, subject_id, hadm_id, icd9_code,
           substr(icd9_code, 1, cut) || '.' || substr(icd9_code, cut + 1) AS code
    FROM (SELECT *, 'diagnosis' AS kind, CASE WHEN icd9_code LIKE 'E%' THEN 4 ELSE 3 END AS cut FROM diagnoses_icd
          UNION ALL
          SELECT *, 'procedure', 2 FROM procedures_icd)
    WHERE icd9_code <> ''),
label_sets AS (
    SELECT subject_id, hadm_id, list_sort(list(DISTINCT code)) AS codes
    FROM codes WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL GROUP BY ALL)"""

FIRST_NOTES_CTE = """
first_notes AS (
    SELECT * FROM note_events
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY charttime NULLS FIRST, row_id) = 1),
kept AS (SELECT * FROM first_notes WHERE category = 'Discharge summary' AND hadm_id IS NOT NULL)"""

TOKENIZED_NOTES_CTE = f"""
tokenized AS (SELECT *, {tokenize_sql("text")} AS tokens FROM (SELECT DISTINCT * FROM note_events))"""

EXAMPLES_CTE = f"""{CODES_CTE}, {FIRST_NOTES_CTE},
examples AS (
    SELECT hadm_id, subject_id, row_id, {tokenize_sql("text")} AS tokens, codes,
           CASE WHEN {hash_fraction_sql("hadm_id", 41)} < 0.8 THEN 'train'
                WHEN {hash_fraction_sql("hadm_id", 41)} < 0.9 THEN 'test' ELSE 'valid' END AS split
    FROM kept JOIN label_sets USING (subject_id, hadm_id))"""

DICTIONARIES_CTE = f"""{EXAMPLES_CTE},
vocabulary AS (
    SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INT) AS token_id, count(*) AS n
    FROM (SELECT unnest(tokens) AS word FROM examples) GROUP BY word HAVING count(*) >= 3),
code_dictionary AS (
    SELECT code, CAST(row_number() OVER (ORDER BY code) - 1 AS INT) AS label_id,
           count(DISTINCT hadm_id) AS n_admissions
    FROM codes WHERE hadm_id IN (SELECT hadm_id FROM kept) GROUP BY code)"""


def _parse_id_list_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\[ *(-?[0-9]{{1,9}} *(, *-?[0-9]{{1,9}} *)*)?\]')
                THEN CAST(regexp_extract_all({text}, '-?[0-9]+') AS INT[]) END"""


SEQUENCES_CTE = f"""
parsed AS (
    SELECT example_id, split, {_parse_id_list_sql("token_list")} AS token_ids, {_parse_id_list_sql("label_list")} AS label_ids,
           (SELECT count(*) FROM saved_vocab) AS n_words, (SELECT count(*) FROM saved_labels) AS n_labels
    FROM stored_examples),
validated AS (
    SELECT *, CASE WHEN token_ids IS NULL THEN 'unreadable_tokens'
                   WHEN label_ids IS NULL THEN 'unreadable_labels'
                   WHEN len([t FOR t IN token_ids IF t <> -1 AND t NOT BETWEEN 1 AND n_words]) > 0
                        THEN 'token_out_of_range'
                   WHEN len([l FOR l IN label_ids IF l < 0 OR l >= n_labels]) > 0 THEN 'label_out_of_range'
                   ELSE 'ok' END AS status
    FROM parsed),
shaped AS (
    SELECT example_id, split,
           CAST([CASE t WHEN -1 THEN n_words + 1 ELSE t END FOR t IN token_ids[1:1000]] AS INT[]) AS token_ids,
           CAST(least(len(token_ids), 1000) AS INT) AS seq_length, list_sort(list_distinct(label_ids)) AS label_ids
    FROM validated WHERE status = 'ok')"""

DECODED_SEQUENCES_CTE = f"""{SEQUENCES_CTE},
sentences AS (
    SELECT example_id, string_agg(coalesce(word, '-'), ' ' ORDER BY pos) AS sentence
    FROM (SELECT example_id, unnest(token_ids) AS token_index, generate_subscripts(token_ids, 1) AS pos FROM shaped)
    LEFT JOIN saved_vocab USING (token_index) GROUP BY ALL),
true_codes AS (
    SELECT example_id, string_agg(code, ',' ORDER BY label_index) AS codes
    FROM (SELECT example_id, unnest(label_ids) AS label_index FROM shaped)
    JOIN saved_labels USING (label_index) GROUP BY ALL),
decoded AS (
    SELECT example_id, split, coalesce(sentence, '') AS sentence, coalesce(codes, '') AS codes
    FROM shaped LEFT JOIN sentences USING (example_id) LEFT JOIN true_codes USING (example_id))"""
