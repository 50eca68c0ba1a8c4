SELECT file_id, count(received_at) AS deliveries,
       min(epoch_us(received_at) - epoch_us(landed_at)) // 1000000 AS delay_seconds,
       count(received_at) = 0 AS unannounced
FROM landing_files f
LEFT JOIN ({{event_records}}) r ON r.bucket = f.bucket AND r.object_key = f.object_key
      AND received_at BETWEEN landed_at AND landed_at + INTERVAL 900 SECOND
WHERE f.object_key LIKE '%.csv' GROUP BY file_id
