"""DuckDB reference SQL for the final results of the queries in ``streams`` that have no batch equivalent."""

from chartcoder.queries.inputs_sql import (
    EXAMPLES_CTE,
    FIRST_NOTES_CTE,
    TOKENIZED_NOTES_CTE,
)

FIRST_NOTE_HEADERS = f"""
WITH {FIRST_NOTES_CTE}
SELECT hadm_id, row_id, subject_id, charttime, category, category IS NOT DISTINCT FROM 'Discharge summary' AS is_summary
FROM first_notes WHERE hadm_id IS NOT NULL"""

EXAMPLE_NOTES = f"""
WITH {EXAMPLES_CTE} SELECT hadm_id, subject_id, row_id, CAST(len(tokens) AS INT) AS n_tokens, codes FROM examples"""

SUMMARY_WORD_COUNTS = f"""
WITH {TOKENIZED_NOTES_CTE}
SELECT word, count(*) AS n, word NOT IN (SELECT word FROM saved_vocab) AS is_new
FROM (SELECT unnest(tokens) AS word FROM tokenized WHERE category = 'Discharge summary')
GROUP BY word HAVING count(*) >= 3"""
