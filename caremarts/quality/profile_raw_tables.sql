WITH cells AS (
    SELECT 'patients' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'providers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM providers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'encounters', * FROM (SELECT COLUMNS(*)::VARCHAR FROM encounters)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'diagnoses', * FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnoses)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'claims', * FROM (SELECT COLUMNS(*)::VARCHAR FROM claims)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM information_schema.columns LEFT JOIN frequencies USING (table_name, column_name)
WHERE table_name IN ('patients', 'providers', 'encounters', 'diagnoses', 'claims')
GROUP BY ALL
