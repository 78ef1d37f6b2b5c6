SELECT
    table_name,
    row_count AS raw_rows,
    if(table_name = 'encounters', (SELECT count(*) FROM stays), row_count) AS staged_rows
FROM row_counts
