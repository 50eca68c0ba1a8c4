SELECT file_id, if(lines_quarantined = 0, 'loaded', 'salvaged') AS status,
       if(lines_quarantined = 0, rows_loaded, 0) AS rows_before, rows_loaded AS rows_after, lines_quarantined,
       last_seen, CAST(sum(rows_loaded) OVER () AS BIGINT) AS summary_row_count
FROM ({{quarantine_load}})
