"""DuckDB reference SQL for the queries in ``cohort``."""

from chartcoder.queries.inputs_sql import (
    CODES_CTE,
    DICTIONARIES_CTE,
    EXAMPLES_CTE,
    FIRST_NOTES_CTE,
    TOKENIZED_NOTES_CTE,
    split_words_sql,
)

NORMALIZED_CODES = f"WITH {CODES_CTE} SELECT * FROM codes"

CODE_USAGE = f"""
WITH {CODES_CTE}
SELECT kind, code, count(*) AS n_rows, count(DISTINCT hadm_id) AS n_admissions, count(DISTINCT subject_id) AS n_patients
FROM codes GROUP BY ALL"""

SORTED_NOTES = """
SELECT row_number() OVER (ORDER BY CAST(hadm_id AS VARCHAR) NULLS FIRST, charttime NULLS FIRST, row_id) AS pos,
       row_id, hadm_id, charttime, category
FROM note_events"""

FIRST_NOTE_PER_ADMISSION = f"""
WITH {FIRST_NOTES_CTE} SELECT hadm_id, row_id, subject_id, charttime, category, text FROM first_notes"""

FIRST_DISCHARGE_SUMMARY = f"""
WITH {FIRST_NOTES_CTE}
SELECT hadm_id, row_id, subject_id, charttime, count(*) OVER (PARTITION BY hadm_id) AS n_summaries,
       row_id NOT IN (SELECT row_id FROM first_notes) AS lost_by_default
FROM (SELECT DISTINCT * FROM note_events WHERE category = 'Discharge summary' AND hadm_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY charttime NULLS FIRST, row_id) = 1"""

NOTE_TOKENS = f"""
WITH {TOKENIZED_NOTES_CTE}
SELECT row_id, tokens, CAST(len(tokens) AS INT) AS n_tokens,
       CAST(len({split_words_sql("text")}) - len(tokens) AS INT) AS n_numeric
FROM tokenized"""

CODES_WITH_NOTES = f"""
WITH {CODES_CTE}, {FIRST_NOTES_CTE}
SELECT kind, row_id, subject_id, hadm_id, code FROM codes WHERE hadm_id IN (SELECT hadm_id FROM kept)"""

ADMISSION_LABEL_SETS = (
    f"WITH {CODES_CTE} SELECT *, CAST(len(codes) AS INT) AS n_codes FROM label_sets"
)

LABELLED_EXAMPLES = f"""
WITH {EXAMPLES_CTE}
SELECT hadm_id, subject_id, tokens, CAST(len(tokens) AS INT) AS n_tokens, codes, CAST(len(codes) AS INT) AS n_codes
FROM examples"""

EXAMPLE_SPLITS = f"""
WITH {EXAMPLES_CTE}
SELECT hadm_id, subject_id, CAST(len(tokens) AS INT) AS n_tokens, CAST(len(codes) AS INT) AS n_codes, split
FROM examples"""

COHORT_FUNNEL = f"""
WITH {DICTIONARIES_CTE}
SELECT 'note_rows' AS stage, count(*) AS n FROM note_events
UNION ALL SELECT 'admissions', count(DISTINCT hadm_id) FROM note_events
UNION ALL SELECT 'with_summary', count(DISTINCT hadm_id) FROM note_events WHERE category = 'Discharge summary'
UNION ALL SELECT 'summary_first', count(*) FROM kept
UNION ALL SELECT 'code_rows', (SELECT count(*) FROM diagnoses_icd) + (SELECT count(*) FROM procedures_icd)
UNION ALL SELECT 'coded_rows', count(*) FROM codes
UNION ALL SELECT 'matched_rows', count(*) FROM codes WHERE hadm_id IN (SELECT hadm_id FROM kept)
UNION ALL SELECT 'labels', count(*) FROM code_dictionary
UNION ALL SELECT 'examples', count(*) FROM examples
UNION ALL SELECT 'tokens', CAST(coalesce(sum(len(tokens)), 0) AS BIGINT) FROM examples"""

VOCABULARY_COVERAGE = f"""
WITH {TOKENIZED_NOTES_CTE},
occurrences AS (
    SELECT row_id, category, unnest(tokens) AS word FROM tokenized
    UNION ALL SELECT row_id, category, NULL FROM tokenized)
SELECT category, count(DISTINCT row_id) AS n_notes, count(word) AS n_tokens,
       count(word) FILTER (token_index IS NULL) AS n_unknown,
       count(DISTINCT word) FILTER (token_index IS NULL) AS n_unknown_words,
       n_unknown / nullif(n_tokens, 0) AS unknown_share
FROM occurrences LEFT JOIN saved_vocab USING (word) GROUP BY category"""

PATIENT_OVERLAP = f"""
WITH {EXAMPLES_CTE}
SELECT split, count(*) AS n_examples, count(DISTINCT subject_id) AS n_patients,
       count(*) FILTER (shared) AS n_shared_examples, count(DISTINCT subject_id) FILTER (shared) AS n_shared_patients
FROM (SELECT *, subject_id IN (SELECT subject_id FROM examples WHERE split = 'train') AS shared FROM examples)
GROUP BY split"""
