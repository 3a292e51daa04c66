WITH stages (stage, rows_read, rows_kept) AS (
    SELECT 'catalog', (SELECT count(*) FROM course_catalog), count(*) FROM filter_pre_specialization
    UNION ALL SELECT 'students', (SELECT count(*) FROM transcripts), count(*) FROM eligible_students
    UNION ALL SELECT 'coded', (SELECT coalesce(sum(entries), 0)::BIGINT FROM eligible_students), count(*)
        FROM read_transcript_files JOIN eligible_students USING (id)
    UNION ALL SELECT 'latest', count(*), (SELECT count(*) FROM last_entries)
        FROM read_transcript_files JOIN eligible_students USING (id)
    UNION ALL SELECT 'pre_specialization', count(*), count(*) FILTER (early) FROM last_entries
    UNION ALL SELECT 'without_hu', count(*), count(*) FILTER (NOT humanities) FROM last_entries WHERE early
    UNION ALL SELECT 'marked', count(*), count(*) FILTER (marked) FROM last_entries WHERE early AND NOT humanities
)
SELECT *, rows_read - rows_kept AS rows_removed FROM stages
