SELECT notification_id, position, bucket, object_key, 's3://' || bucket || '/' || object_key AS uri, valid
FROM ({{event_records}})
