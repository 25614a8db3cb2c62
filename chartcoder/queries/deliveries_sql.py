"""DuckDB reference SQL for the queries in ``deliveries``."""

from chartcoder.queries.cohort_sql import LABELLED_EXAMPLES
from chartcoder.sources.csv_files import CODE_COLUMNS, NOTE_COLUMNS


def _field_aliases_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(columns, start=1)
    )


def _latest_records_sql(table_name: str) -> str:
    return f"""
    SELECT * REPLACE (CAST(row_id AS BIGINT) AS row_id, CAST(subject_id AS BIGINT) AS subject_id,
                      CAST(hadm_id AS BIGINT) AS hadm_id)
    FROM {table_name}
    WHERE regexp_full_match(row_id, '[0-9]{{1,18}}')
      AND regexp_full_match(coalesce(subject_id, '0'), '[0-9]{{1,18}}')
      AND regexp_full_match(coalesce(hadm_id, '0'), '[0-9]{{1,18}}')
    QUALIFY row_number() OVER (PARTITION BY kind, CAST(row_id AS BIGINT) ORDER BY file_id DESC, place DESC) = 1"""


_RECORDS_CTE = rf"""
lines AS (SELECT file_id, kind, regexp_extract_all(content, '("[^"]*"|[^"\n])+')[2:] AS lines FROM csv_uploads),
records AS (
    SELECT file_id, kind, place,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM (SELECT file_id, kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM lines)),
note_records AS (SELECT file_id, kind, place, {_field_aliases_sql(NOTE_COLUMNS)} FROM records WHERE kind = 'notes'),
code_records AS (
    SELECT file_id, kind, place, {_field_aliases_sql(CODE_COLUMNS)}
    FROM records WHERE kind IN ('diagnoses', 'procedures'))"""

_MERGED_CTE = f"""{_RECORDS_CTE},
note_winners AS ({_latest_records_sql("note_records")}),
code_winners AS ({_latest_records_sql("code_records")}),
merged_notes AS (
    SELECT DISTINCT *, CAST(NULL AS BIGINT) AS file_id FROM note_events ANTI JOIN note_winners USING (row_id)
    UNION ALL SELECT {", ".join(NOTE_COLUMNS)}, file_id FROM note_winners),
merged_codes AS (
    SELECT kind, row_id, subject_id, hadm_id, icd9_code
    FROM (SELECT 'diagnoses' AS kind, * FROM diagnoses_icd UNION ALL SELECT 'procedures', * FROM procedures_icd)
    ANTI JOIN code_winners USING (kind, row_id)
    UNION ALL SELECT kind, row_id, subject_id, hadm_id, icd9_code FROM code_winners)"""

NOTE_RECORDS = f"WITH {_RECORDS_CTE} SELECT * EXCLUDE (kind, place) FROM note_records"

CODE_RECORDS = f"WITH {_RECORDS_CTE} SELECT * EXCLUDE (place) FROM code_records"

MERGED_NOTES = f"WITH {_MERGED_CTE} SELECT * FROM merged_notes"

REFRESHED_EXAMPLES = f"""
WITH {_MERGED_CTE},
earlier AS ({LABELLED_EXAMPLES}),
rebuilt AS (
    WITH note_events AS (SELECT * FROM merged_notes),
         diagnoses_icd AS (SELECT * EXCLUDE (kind) FROM merged_codes WHERE kind = 'diagnoses'),
         procedures_icd AS (SELECT * EXCLUDE (kind) FROM merged_codes WHERE kind = 'procedures')
    SELECT * FROM ({LABELLED_EXAMPLES}))
SELECT hadm_id,
       CASE WHEN e.codes IS NULL THEN 'added' WHEN r.codes IS NULL THEN 'removed'
            WHEN e.subject_id = r.subject_id AND e.tokens = r.tokens AND e.codes = r.codes THEN 'unchanged'
            ELSE 'changed' END AS status,
       r.subject_id, r.n_tokens, r.codes
FROM earlier e FULL JOIN rebuilt r USING (hadm_id)"""
